"""A plain, single-threaded statement of the online clustering rule.

Written independently of the library, straight from the rule, to check the
distributed implementation against.
"""

import hashlib


def draw(seed, stage, keys, seq):
    text = ":".join([str(seed), str(stage)] + [str(k) for k in keys] + [str(seq)])
    return (int(hashlib.md5(text.encode()).hexdigest()[:13], 16) + 1) / 2.0 ** 52


def d2(a, b):
    total = 0.0
    for i in range(max(len(a), len(b))):
        x = a[i] if i < len(a) else 0.0
        y = b[i] if i < len(b) else 0.0
        total = total + (x - y) * (x - y)
    return total


def online(points, k, draws, gate_power=1):
    """``points``: list of (seq, vector) in order; ``draws``: seq -> u.

    Returns (labels {seq: (centre_id, role, d2)}, centres [(id, seq, vec)], f, q).
    """
    centres, labels = [], {}
    f, q = None, 0
    for seq, x in points:
        if len(centres) < k + 10:
            centres.append((len(centres) + 1, seq, x))
            labels[seq] = (len(centres), "seed", 0.0)
            if len(centres) == k + 10:
                pair = sorted(d2(a[2], b[2]) for i, a in enumerate(centres)
                              for b in centres[i + 1:])
                total = 0.0
                for v in pair[:10]:
                    total += v
                f = total / 2
            continue
        best, best_id = None, None
        for cid, _, c in centres:
            d = d2(c, x)
            if best is None or d < best:
                best, best_id = d, cid
        u = draws[seq] ** gate_power
        if best > 0 and (f == 0 or u * f <= best):
            centres.append((len(centres) + 1, seq, x))
            labels[seq] = (len(centres), "opened", best)
            if f == 0:
                f = best
            q += 1
            if q >= k:
                q, f = 0, f * 10
        else:
            labels[seq] = (best_id, "assigned", best)
    return labels, centres, f, q


def two_stage(points, k, chunk_bounds, seed=42):
    """Chunked two-stage rule: stage-1 gate against the model at chunk start,
    then the online rule (square-root gate, stage-2 draws) on the candidates,
    continuing one model.  Returns {seq: (centre_id, role, d2, stage)}."""
    centres, f, q = [], None, 0
    labels = {}
    for lo, hi in chunk_bounds:
        chunk = [(s, x) for s, x in points if lo <= s <= hi]
        seeded = len(centres) >= k + 10
        candidates = []
        for s, x in chunk:
            if not seeded:
                candidates.append((s, x))
                continue
            best, best_id = None, None
            for cid, _, c in centres:
                d = d2(c, x)
                if best is None or d < best:
                    best, best_id = d, cid
            u = draw(seed, 1, [], s)
            if best > 0 and u * u * f <= best:
                candidates.append((s, x))
            else:
                labels[s] = (best_id, "assigned", best, 1)
        for s, x in candidates:
            if len(centres) < k + 10:
                centres.append((len(centres) + 1, s, x))
                labels[s] = (len(centres), "seed", 0.0, 2)
                if len(centres) == k + 10:
                    pair = sorted(d2(a[2], b[2]) for i, a in enumerate(centres)
                                  for b in centres[i + 1:])
                    total = 0.0
                    for v in pair[:10]:
                        total += v
                    f = total / 2
                continue
            best, best_id = None, None
            for cid, _, c in centres:
                d = d2(c, x)
                if best is None or d < best:
                    best, best_id = d, cid
            u = draw(seed, 2, [], s)
            if best > 0 and (f == 0 or u * u * f <= best):
                centres.append((len(centres) + 1, s, x))
                labels[s] = (len(centres), "opened", best, 2)
                if f == 0:
                    f = best
                q += 1
                if q >= k:
                    q, f = 0, f * 10
            else:
                labels[s] = (best_id, "assigned", best, 2)
    return labels
