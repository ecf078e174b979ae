"""Canonical length-limited Huffman coding of integer ids, with arrays.

A code is known by its lengths alone: codes are handed out in the order of length, then id.
Coded ids form one bit string, most significant bit first.  Every ``STRIDE`` ids its bit offset
is written down, and decoding goes on from all these checkpoints at once, with one table lookup
per id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_BITS = 18
STRIDE = 512


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Best code lengths up to ``max_bits`` (package-merge); 0 for ids that don't occur."""
    lengths = np.zeros(len(counts), dtype=np.uint8)
    used = np.flatnonzero(counts)
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids don't fit codes of {max_bits} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    level, leaves = weights, [np.ones(len(used), dtype=bool)]
    for _ in range(max_bits - 1):
        packages = level[:len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        level = merged[order]
        leaves.append(order < len(used))
    taken, depth = 2 * len(used) - 2, np.zeros(len(used), dtype=np.uint8)
    for is_leaf in reversed(leaves):
        single = int(is_leaf[:taken].sum())
        depth[:single] += 1
        taken = 2 * (taken - single)
    lengths[used] = depth
    return lengths


@dataclass
class Codebook:
    lengths: np.ndarray
    codes: np.ndarray
    table: np.ndarray
    bits: int

    @classmethod
    def of(cls, lengths: np.ndarray) -> Codebook:
        used = np.flatnonzero(lengths)
        used = used[np.argsort(lengths[used], kind="stable")]
        bits = int(lengths.max(initial=1))
        room = np.left_shift(1, bits - lengths[used].astype(np.int64))
        starts = np.cumsum(room) - room
        codes = np.zeros(len(lengths), dtype=np.uint64)
        codes[used] = starts >> (bits - lengths[used].astype(np.int64))
        table = np.zeros(1 << bits, dtype=np.uint64)
        table[:room.sum()] = np.repeat(used.astype(np.uint64) << np.uint64(8) | lengths[used], room)
        return cls(lengths, codes, table, bits)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit string, and the bit offset of every ``STRIDE``-th id."""
        if not len(ids):
            return b"", np.zeros(0, dtype=np.int64)
        sizes = self.lengths[ids].astype(np.int64)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        word, codes = starts >> 6, self.codes[ids]
        free = 64 - (starts & 63) - sizes
        fits = free >= 0
        shifted = np.where(fits, codes << np.maximum(free, 0).astype(np.uint64), codes >> np.maximum(-free, 0).astype(np.uint64))
        firsts = np.flatnonzero(np.diff(word, prepend=-1))
        packed = np.zeros(int(word[-1]) + 2, dtype=np.uint64)
        packed[word[firsts]] = np.bitwise_or.reduceat(shifted, firsts)
        over = np.flatnonzero(~fits)
        packed[word[over] + 1] |= codes[over] << (64 + free[over]).astype(np.uint64)
        return packed.astype(">u8").tobytes()[:(int(ends[-1]) + 7) // 8], starts[::STRIDE]

    def decode(self, data: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a bit string."""
        if not n:
            return np.zeros(0, dtype=np.uint32)
        padded = np.frombuffer(data + bytes(8), dtype=np.uint8)
        windows = np.ndarray((len(data) + 4,), dtype=">u4", buffer=padded, strides=(1,))
        at, out = checkpoints.astype(np.int64), np.zeros((len(checkpoints), STRIDE), dtype=np.uint32)
        mask = (1 << self.bits) - 1
        for step in range(min(STRIDE, n)):
            if step == n - (len(at) - 1) * STRIDE and len(at) > 0:
                at = at[:-1]
            peek = windows[at >> 3].astype(np.int64) >> (32 - self.bits - (at & 7))
            found = self.table[peek & mask]
            out[:len(at), step] = found >> np.uint64(8)
            at = at + (found & np.uint64(255)).astype(np.int64)
        return out.reshape(-1)[:n]
