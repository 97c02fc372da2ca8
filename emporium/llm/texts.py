"""Words of many texts at once, as numpy arrays over Arrow string buffers.

Every separator used here is an ASCII byte, so UTF-8 text can be split byte by
byte. Words are told apart by a 64-bit hash of their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

_BYTES = np.arange(256)
#: Bytes of words that end at ASCII white space.
SPACED = (_BYTES != 0x20) & ~((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: Bytes of words of letters and digits; every non-ASCII character counts as a letter.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
)
#: Bytes of words of letters alone; every non-ASCII character counts as a letter.
LETTERS = ALPHANUMERIC & ~((_BYTES >= 0x30) & (_BYTES <= 0x39))

_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)
_EXACT_VALUES = np.random.default_rng(20180917).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES = _EXACT_VALUES[_LOWER]
_BASE = 0x9E3779B97F4A7C15
HASHED_AT_ONCE = 1 << 16


def _powers_of(base: int) -> np.ndarray:
    powers = np.full(HASHED_AT_ONCE + 1, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_POWERS, _INVERSE_POWERS = _powers_of(_BASE), _powers_of(pow(_BASE, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of several texts: word i is data[starts[i]:ends[i]], text k has words first[k] to first[k + 1]."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def _sums(self, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The polynomials of the byte runs starts[i] to ends[i], which lie in order within HASHED_AT_ONCE bytes."""
        data = self.data[starts[0] : ends[-1]]
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values[data] * _POWERS[: len(data)], out=sums[1:])
        starts, ends = starts - starts[0], ends - starts[0]
        return (sums[ends] - sums[starts]) * _INVERSE_POWERS[starts]

    def hashes(self, exact: bool = False) -> np.ndarray:
        """A 64-bit hash of each word, with A-Z and a-z equal unless ``exact``. Needs little memory besides, however long a word is."""
        values = _EXACT_VALUES if exact else _BYTE_VALUES
        out = np.zeros(len(self.starts), dtype=np.uint64)
        turns = np.flatnonzero(self.starts[1:] < self.starts[:-1]) + 1  # words may be listed in several passes over the text
        for i, last in zip([0, *turns.tolist()], [*turns.tolist(), len(out)], strict=True):
            while i < last:
                start, end = int(self.starts[i]), int(self.ends[i])
                j = i + max(1, int(np.searchsorted(self.ends[i:last], start + HASHED_AT_ONCE, side="right")))
                if end - start <= HASHED_AT_ONCE:
                    out[i:j] = self._sums(self.starts[i:j], self.ends[i:j], values)
                else:
                    for at in reversed(range(start, end, HASHED_AT_ONCE)):
                        out[i : i + 1] = out[i : i + 1] * _POWERS[-1] + self._sums(np.array([at]), np.array([min(end, at + HASHED_AT_ONCE)]), values)
                i = j
        return mix(out)

    def characters_before(self) -> np.ndarray:
        """For each byte position, the characters of all texts before it."""
        out = np.zeros(len(self.data) + 1, dtype=np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=out[1:])
        return out


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Split texts into maximal runs of the given bytes; a null text has no words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    low, high = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(data, dtype=np.uint8)[low:high] if high > low else np.zeros(0, np.uint8)
    offsets = offsets - low
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    before, here, after = inside[:-2].copy(), inside[1:-1], inside[2:].copy()
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner] = False
    after[inner - 1] = False
    starts = np.flatnonzero(here & ~before)
    ends = np.flatnonzero(here & ~after) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def slices(batch: pa.RecordBatch, texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch so that each part holds at most ``most_bytes`` of text, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
        yield batch.slice(start, stop - start), texts.slice(start, stop - start)
        start = stop


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... with counts[0] values, then the same for each further start."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Distinct sorted hashes of all runs of ``width`` words; fewer words form one run, none give no run."""
    if len(hashes) == 0:
        return hashes
    return np.unique(windows(hashes, min(width, len(hashes))))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words, in text order."""
    n = max(0, len(hashes) - width + 1)
    out = np.full(n, width, dtype=np.uint64)
    for i in range(width):
        out = mix(out * np.uint64(_BASE) + hashes[i : i + n])
    return out
