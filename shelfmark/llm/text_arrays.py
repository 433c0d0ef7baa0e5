"""NumPy views of Arrow text columns, and hashes of their words and windows.

The functions work on whole Arrow batches, so no per-character or per-word
Python runs.  Hashes are polynomials modulo 2**64 followed by a bit mixer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the polynomial's base and of its inverse, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (
                np.concatenate([np.ones(1, np.uint64),
                                np.cumprod(np.full(n, base, dtype=np.uint64))])
                for base in (_BASE, _INVERSE))
        return self.up[:n], self.down[:n]


_powers = _Powers()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's UTF-8 bytes and its row offsets; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), ends


def slices(offsets: np.ndarray, most: int = _SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of whole rows holding about ``most`` bytes, or one longer row."""
    row, n = 0, len(offsets) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, min(end, n)
        row = min(end, n)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums: entry i covers the first i bytes."""
    up, _ = _powers(len(data) + 1)
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans, equal for equal bytes wherever they stand."""
    _, down = _powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each row where its words start.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case.  ``offsets`` are the rows' bounds within ``data``.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    solid = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)  # a word cannot cross a row's bound
    cut[offsets] = True
    starts = np.flatnonzero(solid & np.concatenate([[True], ~solid[:-1] | cut[1:-1]]))
    ends = np.flatnonzero(solid & np.concatenate([~solid[1:] | cut[1:-1], [True]])) + 1
    hashed = span_hashes(prefix_hashes(_LOWER[data]), starts, ends)
    return hashed, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For every text, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words gives one shingle of all of them; a text without
    words gives none.
    """
    data, offsets = text_bytes(column)
    weights = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for first, last in slices(offsets):
        bounds = offsets[first:last + 1] - offsets[first]
        words, at = word_hashes(data[offsets[first]:offsets[last]], bounds)
        n = max(0, len(words) - width + 1)
        joined = np.zeros(n, dtype=np.uint64)
        for k in range(width):
            joined += words[k:k + n] * weights[k]
        joined = mix(joined)
        for a, b in zip(at[:-1], at[1:]):
            if b - a >= width:
                found = np.sort(joined[a:b - width + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif b > a:
                short = (words[a:b] * weights[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield mix(np.array([short], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)
