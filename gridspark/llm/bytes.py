"""Array kernels over whole batches of texts.

Texts reach Python as Arrow batches, whose strings already lie end to end in
one buffer. The kernels here work on that buffer at once: they find words,
hash every word or fixed-length span, and never loop over characters. Work is
done in slices of a megabyte at most, so memory doesn't depend on how many rows a
batch holds; a single longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Odd multipliers of the two independent polynomial hashes (modulo 2**64).
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
SLICE_BYTES = 512 << 10
#: Slices whose hashes are dealt to many fragments are larger, so that fragments come in fewer pieces.
DEALT_BYTES = 1 << 20
#: Longest byte array whose powers a worker keeps.
KEPT_POWERS = 4 << 20


def symbol_values(seed: int) -> np.ndarray:
    """One random 64-bit value per byte, fixed by the seed."""
    return np.random.default_rng(seed).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit hashes so that their order and every bit look random."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def powers_of(base: int, size: int) -> np.ndarray:
    """``base**0`` to ``base**(size - 1)`` modulo 2**64."""
    factors = np.full(size, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


class PrefixHashes:
    """Prefix sums that answer the hash of any span of one byte array.

    With ``total[i] = sum(value[data[j]] * base**j for j < i)``, a span's hash is
    ``(total[end] - total[start]) * base**-start``: equal spans have equal hashes
    wherever they stand.
    """

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, data: np.ndarray, which: int = 0):
        powers, self.inverse = self._tables(which, len(data) + 1)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(symbol_values(which)[data] * powers[: len(data)], out=self.total[1:])

    @classmethod
    def _tables(cls, which: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        have = cls._powers.get(which)
        if have is None or len(have[0]) < size:
            size = max(size, DEALT_BYTES + (DEALT_BYTES >> 2))
            base = BASES[which]
            have = (powers_of(base, size), powers_of(pow(base, -1, 2**64), size))
            if size <= KEPT_POWERS:
                cls._powers[which] = have
        return have

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.total[ends] - self.total[starts]) * self.inverse[starts]

    def windows(self, size: int) -> np.ndarray:
        """Hash of every span of ``size`` bytes, by start."""
        n = len(self.total) - size
        return (self.total[size:] - self.total[:n]) * self.inverse[:n] if n > 0 else np.zeros(0, np.uint64)


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches, of ``most`` bytes, with the bytes of a text column and each text's bounds in them.

    A null text counts as empty. Text ``i`` of a slice is ``data[bounds[i]:bounds[i + 1]]``.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        raw = texts.buffers()
        offsets = np.frombuffer(raw[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
        data = np.frombuffer(raw[2], np.uint8) if raw[2] is not None and raw[2].size else np.zeros(0, np.uint8)
        row = 0
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
            bounds = offsets[row : end + 1]
            yield batch.slice(row, end - row), data[bounds[0] : bounds[-1]], bounds - bounds[0]
            row = end


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


class Words:
    """Words of a slice of texts: maximal runs of word bytes that lie in one text.

    ``starts`` and ``ends`` are byte positions in the slice, ``first[i]`` is the
    index of text ``i``'s first word (and ``first[i + 1]`` ends its words).
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray):
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = is_word[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside[:-1]
        cut = np.zeros(len(data) + 1, bool)
        cut[bounds] = True
        self.starts = np.flatnonzero(inside & (~before | cut))
        self.ends = np.flatnonzero(before & (~inside | cut))
        self.first = np.searchsorted(self.starts, bounds)

    def hashes(self, data: np.ndarray, which: int = 0) -> np.ndarray:
        return mixed(PrefixHashes(data, which).spans(self.starts, self.ends))


def word_bytes(*separators: range) -> np.ndarray:
    """Table of the bytes that belong to words: all but the given ranges."""
    table = np.ones(256, bool)
    for r in separators:
        table[r.start : r.stop] = False
    return table


#: Words between ASCII white space.
NOT_SPACE = word_bytes(range(0x20, 0x21), range(0x09, 0x0E))
#: Words of lower-case letters, digits and all characters beyond ASCII.
LETTERS = word_bytes(range(0x00, 0x30), range(0x3A, 0x61), range(0x7B, 0x80))
