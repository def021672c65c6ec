"""Words of whole texts and hashes of word windows, vectorised over small batches.

A batch of texts is laid out as one byte buffer.  A word is a maximal run of
bytes that are not separators; its 64-bit hash is a polynomial in its bytes, and
the hash of ``m`` consecutive words is a polynomial in the mixed word hashes, so
every window of every length costs one subtraction of prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BATCH_BYTES = 4 << 20
NO_HASH = np.uint64(0xFFFFFFFFFFFFFFFF)
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93


def separators(ranges: list[tuple[int, int]]) -> np.ndarray:
    """A lookup table that is true for the separator bytes."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Words are runs of anything but ASCII white space.
WHITE_SPACE = separators([(0x09, 0x0D), (0x20, 0x20)])
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
NOT_ALPHANUMERIC = separators([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    if base not in _powers or len(_powers[base][0]) < size:
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(max(size, BATCH_BYTES + 1), b, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers[base] = tuple(tables)
    return _powers[base]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of a hash over all of its bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _ranges_hash(values: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    power, inverse = _power_tables(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


class WordBatch:
    """Word positions and hashes of a few texts; null texts have no words.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``starts`` and
    ``ends`` are byte offsets into ``buffer``.
    """

    def __init__(self, texts: list[str | None], separator: np.ndarray, lower: bool):
        parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        self.buffer = b"\n".join(parts) + b"\n"
        if lower:
            self.buffer = self.buffer.lower()  # bytes: A-Z only
        data = np.frombuffer(self.buffer, np.uint8)
        inside = np.zeros(len(data) + 1, np.int8)
        inside[1:] = ~separator[data]
        change = np.diff(inside)
        self.starts, self.ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        offsets = np.cumsum([0] + [len(p) + 1 for p in parts])
        self.first = np.searchsorted(self.starts, offsets)
        self.text_of = np.repeat(np.arange(len(parts)), np.diff(self.first))
        self.hashes = _ranges_hash(data.astype(np.uint64) + np.uint64(1), BYTE_BASE,
                                   self.starts, self.ends)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For each word, the hash of the window it starts, and whether the text holds it whole."""
        n = len(self.hashes)
        whole = np.zeros(n, bool)
        out = np.full(n, NO_HASH)
        if n >= length:
            at = np.arange(n - length + 1)
            whole[:len(at)] = self.text_of[at] == self.text_of[at + length - 1]
            out[:len(at)] = _ranges_hash(self.hashes, WORD_BASE, at, at + length)
            out[~whole] = NO_HASH
        return out, whole


def local_minima(values: np.ndarray, span: int) -> np.ndarray:
    """Marks the values that are the smallest of some ``span`` consecutive ones, ties included.

    Equal stretches of ``span`` values in two texts therefore share a marked value.
    """
    def slide(a, pick, fill, forward):
        width = 1
        while width < span:
            step = min(width, span - width)
            moved = np.full_like(a, fill)
            if step < len(a):
                if forward:
                    moved[:-step] = a[step:]
                else:
                    moved[step:] = a[:-step]
            a, width = pick(a, moved), width + step
        return a

    smallest = slide(values, np.minimum, NO_HASH, True)
    return (slide(smallest, np.maximum, np.uint64(0), False) == values) & (values != NO_HASH)


def batches(texts: list[str | None]) -> Iterator[slice]:
    """Slices of whole texts of about ``BATCH_BYTES`` characters, a longer text alone."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= BATCH_BYTES // 2:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


_SPACED = bytes(0x20 if inside else c for c, inside in enumerate(NOT_ALPHANUMERIC.tolist()))


def plain_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, with A-Z lower-cased: runs of ASCII letters and digits and of all
    characters beyond ASCII.  A null text has none."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_SPACED).split()
