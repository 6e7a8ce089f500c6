"""Exact counters of word runs in the form of a counting quotient filter.

The word ids of a run are packed into as few bits as they need and permuted by an invertible
function of so many bits, which spreads runs evenly. The low bits choose a shard; of the others
the leading ones, the quotient, choose a place, and the rest, the remainder, is stored there
beside the count. No bit is lost, so the run can be read back and counts are exact. Filters hold
their counters in order and merge like sorted lists.
"""

from __future__ import annotations

import numpy as np

from llm.texts import mix

_U = np.uint64
_FACTORS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def permute(x: np.ndarray, bits: int) -> np.ndarray:
    """A one-to-one mapping of the numbers below two to the power of ``bits``."""
    mask, half = _U(2**bits - 1), _U((bits + 1) // 2)
    for factor in _FACTORS:
        x = (x ^ (x >> half)) * _U(factor) & mask
    return x ^ (x >> half)


def restore(x: np.ndarray, bits: int) -> np.ndarray:
    """The inverse of ``permute``; a shift by half of the bits undoes itself."""
    mask, half = _U(2**bits - 1), _U((bits + 1) // 2)
    for factor in reversed(_FACTORS):
        x = (x ^ (x >> half)) * _U(pow(factor, -1, 2**64)) & mask
    return x ^ (x >> half)


class CountingFilter:
    """Counters of runs of ``words`` ids below two to the power of ``id_bits``.

    ``keys`` are the permuted last ids of each run, as many as fit into 64 bits, and ``others``
    the ids before them; the counters are sorted by both.
    """

    def __init__(self, words: int, id_bits: int, keys: np.ndarray, others: np.ndarray, counts: np.ndarray):
        self.words, self.id_bits = words, id_bits
        self.packed = min(words, 64 // id_bits)
        self.bits = self.packed * id_bits
        self.keys, self.others, self.counts = keys, others.reshape(len(keys), words - self.packed), counts

    @classmethod
    def of_runs(cls, ids: np.ndarray, id_bits: int) -> CountingFilter:
        """Count the rows of a matrix of ids."""
        n = ids.shape[1]
        packed, keys = min(n, 64 // id_bits), np.zeros(len(ids), _U)
        for column in ids.T[n - packed :]:
            keys = keys << _U(id_bits) | column.astype(_U)
        others = ids[:, : n - packed].astype(np.uint32)
        # The other ids shift the packed ones, so that runs which differ in them alone are spread, too.
        keys = permute((keys + cls._shift(others)) & _U(2 ** (packed * id_bits) - 1), packed * id_bits)
        return cls(n, id_bits, keys, others, np.ones(len(ids), np.int64)).sorted()

    @staticmethod
    def _shift(others: np.ndarray) -> np.ndarray:
        shift = np.zeros(len(others), _U)
        for column in others.T:
            shift = mix(shift + column.astype(_U) + _U(1))
        return shift

    def sorted(self) -> CountingFilter:
        """In order, with one counter for each run."""
        order = np.lexsort((*self.others.T[::-1], self.keys)) if self.others.shape[1] else np.argsort(self.keys, kind="stable")
        keys, others, counts = self.keys[order], self.others[order], self.counts[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (others[1:] != others[:-1]).any(1)
        starts = np.flatnonzero(new)
        return CountingFilter(self.words, self.id_bits, keys[starts], others[starts], np.add.reduceat(counts, starts) if len(starts) else counts)

    @staticmethod
    def merged(filters: list[CountingFilter]) -> CountingFilter:
        parts = [np.concatenate([getattr(f, part) for f in filters]) for part in ("keys", "others", "counts")]
        return CountingFilter(filters[0].words, filters[0].id_bits, *parts).sorted()

    def where(self, chosen: np.ndarray) -> CountingFilter:
        return CountingFilter(self.words, self.id_bits, self.keys[chosen], self.others[chosen], self.counts[chosen])

    def runs(self) -> np.ndarray:
        """The counted runs, read back from quotients and remainders."""
        packed = (restore(self.keys, self.bits) - self._shift(self.others)) & _U(2**self.bits - 1)
        columns = [packed >> _U(i * self.id_bits) & _U(2**self.id_bits - 1) for i in reversed(range(self.packed))]
        return np.column_stack([self.others, *columns]).astype(np.int64)

    def _layout(self, size: int, shard_bits: int) -> tuple[int, int]:
        """Bits of the quotient and bytes of the remainder."""
        rest = max(self.bits - shard_bits, 0)
        width = max(rest - size.bit_length() + 7, 0) // 8
        return max(rest - 8 * width, 0), width

    def to_bytes(self, shard_bits: int) -> tuple[bytes, ...]:
        """A shard: for each quotient a 1 for every remainder and then a 0; remainders; other ids; small counts; large counts."""
        rest, n = self.keys >> _U(shard_bits), len(self.keys)
        bits, width = self._layout(n, shard_bits)
        marks = np.zeros(n + (1 << bits), np.uint8)
        marks[(rest >> _U(8 * width)).astype(np.int64) + np.arange(n)] = 1
        remainders = np.ascontiguousarray(rest.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width])
        large = self.counts[self.counts >= 255].astype("<i8")
        return np.packbits(marks).tobytes(), remainders.tobytes(), self.others.astype("<u4").tobytes(), np.minimum(self.counts, 255).astype(np.uint8).tobytes(), large.tobytes()

    @classmethod
    def from_bytes(cls, words: int, id_bits: int, shard_bits: int, shard: int, marks: bytes, remainders: bytes, others: bytes, small: bytes, large: bytes) -> CountingFilter:
        n = len(small)
        out = cls(words, id_bits, np.zeros(n, _U), np.frombuffer(others, "<u4"), np.frombuffer(small, np.uint8).astype(np.int64))
        bits, width = out._layout(n, shard_bits)
        quotients = np.flatnonzero(np.unpackbits(np.frombuffer(marks, np.uint8), count=n + (1 << bits))) - np.arange(n)
        rest = np.zeros((n, 8), np.uint8)
        rest[:, :width] = np.frombuffer(remainders, np.uint8).reshape(n, width)
        rest = rest.view("<u8").ravel().astype(_U)
        if bits:
            rest |= quotients.astype(_U) << _U(8 * width)
        out.keys = rest << _U(shard_bits) | _U(shard)
        out.counts[out.counts == 255] = np.frombuffer(large, "<i8")
        return out
