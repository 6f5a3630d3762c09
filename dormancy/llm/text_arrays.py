"""Words and n-grams of a batch of texts as numpy arrays.

A ``TextBlock`` holds the UTF-8 bytes of some texts end to end, with a prefix
sum of position-weighted byte codes.  The hash of any span, whether a word, a
line or a character n-gram, is then one subtraction and one product, so whole
batches are tokenised and hashed without a Python loop over words.  Hashes
depend only on the span's bytes, never on where it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Space, tab, line feed, vertical tab, form feed and carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Bytes of text that one block holds, unless a single text is longer.
BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that any bits of the result serve as a hash."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse for positions 0 to n."""
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        for name, base in (("_powers", _BASE), ("_inverses", _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverses


class TextBlock:
    """Some texts as one byte array; ``bounds[i]:bounds[i + 1]`` is text i."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data = data
        self.bounds = bounds
        self.n = len(bounds) - 1
        powers, self._inverse = _weights(len(data))
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_CODES[data] * powers[: len(data)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Position-free 64-bit hashes of byte spans."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of flagged bytes within texts: starts, ends, and the
        index of each text's first run (one more entry than texts)."""
        edge = np.zeros(len(inside) + 1, dtype=bool)
        edge[self.bounds] = True
        before = np.empty_like(inside)
        after = np.empty_like(inside)
        if len(inside):
            before[0] = after[-1] = False
            before[1:], after[:-1] = inside[:-1], inside[1:]
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of bytes other than ASCII white space, as ``runs`` gives them."""
        return self.runs(~SPACE[self.data])


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, TextBlock]]:
    """Cut an Arrow string column into blocks: (index of the first text, block).

    A null text counts as an empty one.
    """
    texts = pa.chunked_array([texts]).cast(pa.large_string()).combine_chunks() if not isinstance(texts, pa.ChunkedArray) else texts.cast(pa.large_string()).combine_chunks()
    texts = texts.fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        bounds = offsets[first : last + 1]
        yield first, TextBlock(data[bounds[0] : bounds[-1]], bounds - bounds[0])
        first = last


def occurrence(keys: np.ndarray) -> np.ndarray:
    """For each key, how many equal keys stand before it."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = ranked[1:] != ranked[:-1]
    firsts = np.flatnonzero(new)
    out = np.empty(len(keys), dtype=np.int64)
    out[order] = np.arange(len(keys)) - np.repeat(firsts, np.diff(np.append(firsts, len(keys))))
    return out
