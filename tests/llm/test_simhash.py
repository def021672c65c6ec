"""SimHash groups against all pairs of plainly computed fingerprints."""

import random
import re

import pytest
import xxhash

from centroidal.llm import simhash


def plain_fingerprint(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_document_groups_equal_all_pairs(spark, make_docs, tables):
    rng = random.Random(3)
    words = [f"w{i}É" for i in range(60)]
    texts = [None, "", " \t\n", "One", "one", "a b", "A  b", "x y z q"]
    for _ in range(12):
        base = rng.choices(words, k=400)
        texts += [" ".join(base)] * 2
        for _ in range(4):
            base[rng.randrange(400)] = rng.choice(words)
            texts.append("\n".join(base).upper() if rng.random() < .3 else " ".join(base))
    docs = make_docs(list(enumerate(texts)))
    got = {r.doc_id: r for r in simhash.document_groups(spark, tables(documents=docs)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    groups = plain_groups(prints, 2)
    assert [got[i].component_id for i in range(len(texts))] == groups
    assert len(set(groups)) < len(texts) - 12


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_links_join_all_near_fingerprints(spark, radius):
    rng = random.Random(radius)
    prints = [0, 1, 3, 7, -1]
    for _ in range(60):
        p = rng.choice(prints) if rng.random() < .7 else rng.getrandbits(64) - 2**63
        flipped = (p ^ (1 << rng.randrange(64))) % 2**64
        prints.append(flipped - 2**64 if flipped >= 2**63 else flipped)
    prints = sorted(set(prints))
    links = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "fp bigint"), radius)
    nodes = {r.node: r.component for r in simhash.connected_components(links).collect()}
    want = [prints[g] for g in plain_groups([p % 2**64 for p in prints], radius)]
    assert [nodes.get(p, p) for p in prints] == want


def test_null_and_repeated_ids_and_no_rows(spark, make_docs):
    docs = make_docs([(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (None, "k l m n o")])
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert got == [(5, 5), (5, 5), (None, 5), (None, None)]
    assert simhash.near_duplicates(docs.where("false")).collect() == []
