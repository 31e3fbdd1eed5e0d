"""Lossless coder for blocks of token ids: a context-mixing model drives a range coder.

Three predictors guess the next id: the id that last followed the same two ids (order 2), the one
that last followed the same id (order 1), and the frequencies of all ids so far (order 0). Their
guesses are mixed with weights learned from how often each was right in the same state of
confidence, and the mix gives the interval that the range coder narrows.

A block starts from an empty model, so it can be read without any other block. It is cut into
runs that are coded in step with NumPy; all runs share one model. Arithmetic is in integers only,
so every machine decodes what another has encoded. Layout of a block, little-endian:

    magic b"TOKB", version u8, 3 zero bytes, ids u64, runs u32, crc32 of the ids u32,
    crc32 of the rest u32, words of each run u32 each, the runs' 16-bit words
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

HEADER = struct.Struct("<4sB3xQIII")
MAGIC, VERSION = b"TOKB", 1
RUNS, RUN_IDS = 4096, 64  # at most so many runs; shorter blocks have runs of about RUN_IDS ids

TOTAL_BITS = 26  # of the frequencies of one coding step
SHARES = 64  # in which the mix is expressed
ORDER0_BITS = TOTAL_BITS - 6  # one share holds the whole order-0 distribution
HASH_BITS = 18
REFRESH = 16  # steps after which order-0 frequencies are counted anew

U = np.uint64
TOP, BOTTOM, LOW_MASK = U(1 << 48), U(1 << 32), U((1 << 32) - 1)
S4, S16, S48, TOTAL = U(4), U(16), U(48), U(TOTAL_BITS)


class Model:
    """What encoder and decoder both know after each step."""

    def __init__(self, runs: int, vocabulary: int):
        self.vocabulary = vocabulary
        self.after_one = np.zeros(vocabulary, np.int32)  # id * 4 + confidence
        self.after_two = np.zeros(1 << HASH_BITS, np.int32)
        self.counts = np.zeros(vocabulary, np.int64)
        self.right = np.full((32, 3), 4, np.int64)  # per state: order 2, order 1, neither was right
        self.last = np.zeros(runs, np.int32)
        self.before = np.zeros(runs, np.int32)
        self.step = 0
        self.seen: list[np.ndarray] = []
        self._order0()
        self._weigh()

    def _order0(self) -> None:
        if self.seen:
            self.counts += np.bincount(np.concatenate(self.seen), minlength=self.vocabulary)
            self.seen = []
        room = (1 << ORDER0_BITS) - self.vocabulary
        frequency = 1 + self.counts * room // max(1, int(self.counts.sum()))
        if not self.counts.any():
            frequency += room // self.vocabulary
        self.frequency = frequency.astype(np.int32)
        self.start = np.cumsum(self.frequency, dtype=np.int32) - self.frequency
        self.owners: np.ndarray | None = None

    def order0_ids(self, places: np.ndarray) -> np.ndarray:
        """The ids whose order-0 intervals hold the places."""
        if self.owners is None:
            self.owners = np.repeat(np.arange(self.vocabulary, dtype=np.int32), self.frequency)
        return self.owners[places]

    def _weigh(self) -> None:
        share = (self.right * (SHARES - 1) // self.right.sum(axis=1, keepdims=True)).astype(np.int32)
        self.two, self.one = share[:, 0].copy(), share[:, 1].copy()
        self.one[16:] = 0  # both orders guess the same id

    def guess(self) -> None:
        """Set the guesses and their shares for the next id of every run."""
        self.slot = ((self.last * np.int32(40503)) ^ (self.before * np.int32(30011))) & np.int32((1 << HASH_BITS) - 1)
        self.entry2, self.entry1 = self.after_two[self.slot], self.after_one[self.last]
        self.guess2, self.guess1 = self.entry2 >> 2, self.entry1 >> 2
        same = self.guess2 == self.guess1
        self.state = ((self.entry2 & 3) << 2) + (self.entry1 & 3) + (same << 4)
        self.share2, self.share1 = self.two[self.state], self.one[self.state]

    def learn(self, ids: np.ndarray, hit2: np.ndarray, hit1: np.ndarray) -> None:
        """``hit1`` counts only where order 2 was wrong."""
        for table, at, entry, hit in ((self.after_two, self.slot, self.entry2, hit2), (self.after_one, self.last, self.entry1, self.guess1 == ids)):
            sure = entry & 3
            table[at] = np.where(hit, entry + (sure < 3), np.where(sure == 0, ids << 2, entry - 1))
        self.right += np.bincount(self.state * 3 + np.where(hit2, 0, 2 - hit1), minlength=96).reshape(32, 3)
        self.seen.append(ids)
        self.before, self.last = self.last, ids
        self.step += 1
        if self.step % REFRESH == 0 or self.step in (1, 2, 4, 8):
            self._order0()
            self._weigh()


def _settled(low: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Which runs' highest 16 bits are settled; narrows those that are too narrow to go on."""
    settled = (low ^ (low + span)) < TOP
    narrow = (span < BOTTOM) & ~settled
    if narrow.any():
        span[narrow] = (~low[narrow] + U(1)) & LOW_MASK
        settled |= narrow
    return settled


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """One self-contained block; ``ids`` are below ``vocabulary``."""
    runs = max(1, min(RUNS, len(ids) // RUN_IDS))
    steps = -(-len(ids) // runs)
    grid = np.zeros(runs * steps, np.int32)
    grid[: len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(runs, steps).T)
    model = Model(runs, vocabulary)
    low, span = np.zeros(runs, U), np.full(runs, ~U(0), U)
    owners: list[np.ndarray] = []  # the runs that the words belong to
    words: list[np.ndarray] = []
    for row in grid:
        model.guess()
        hit2 = model.guess2 == row
        hit2 &= model.share2 > 0
        hit1 = (model.guess1 == row) & (model.share1 > 0) & ~hit2
        both = model.share2 + model.share1
        rest = SHARES - both
        start = np.where(hit1, model.share2 << ORDER0_BITS, (both << ORDER0_BITS) + model.start[row] * rest)
        start[hit2] = 0
        size = np.where(hit2, model.share2 << ORDER0_BITS, np.where(hit1, model.share1 << ORDER0_BITS, model.frequency[row] * rest))
        span >>= TOTAL
        low += span * start.astype(U)
        span *= size.astype(U)
        while len(at := np.flatnonzero(settled := _settled(low, span))):
            owners.append(at.astype(np.uint16))
            words.append((low[at] >> S48).astype("<u2"))
            shift = settled.astype(U) << S4
            low <<= shift
            span <<= shift
        model.learn(row, hit2, hit1)
    for shift in (48, 32, 16, 0):
        owners.append(np.arange(runs, dtype=np.uint16))
        words.append((low >> U(shift)).astype("<u2"))
    owner = np.concatenate(owners)
    body = np.bincount(owner).astype("<u4").tobytes() + np.concatenate(words)[np.argsort(owner, kind="stable")].tobytes()
    return HEADER.pack(MAGIC, VERSION, len(ids), runs, zlib.crc32(ids.astype("<u4").tobytes()), zlib.crc32(body)) + body


def decode_block(block: bytes, vocabulary: int) -> np.ndarray:
    """The ids of a block as unsigned 32-bit integers; raises ValueError if it is damaged."""
    magic, version, n, runs, ids_crc, body_crc = HEADER.unpack_from(block)
    body = memoryview(block)[HEADER.size :]
    if magic != MAGIC or version != VERSION or zlib.crc32(body) != body_crc:
        raise ValueError("damaged block of token ids")
    steps = -(-n // runs)
    used = np.frombuffer(body, "<u4", runs).astype(np.int64)
    words = np.append(np.frombuffer(body, "<u2", offset=4 * runs), np.zeros(4, np.uint16))
    at = np.cumsum(used) - used
    model = Model(runs, vocabulary)
    low, span, code = np.zeros(runs, U), np.full(runs, ~U(0), U), np.zeros(runs, U)
    for _ in range(4):
        code = (code << S16) | words[at]
        at += 1
    grid = np.empty((steps, runs), np.int32)
    for row in grid:
        model.guess()
        span >>= TOTAL
        value = ((code - low) // span).astype(np.int32)
        bound2 = model.share2 << ORDER0_BITS
        both = model.share2 + model.share1
        bound1 = both << ORDER0_BITS
        rest = SHARES - both
        hit2 = value < bound2
        hit1 = (value < bound1) & ~hit2
        row[:] = np.where(hit2, model.guess2, model.guess1)
        start, size = np.where(hit2, 0, bound2), np.where(hit2, bound2, bound1 - bound2)
        if len(new := np.flatnonzero(value >= bound1)):
            bound, scale = bound1[new], rest[new]
            row[new] = found = model.order0_ids((value[new] - bound) // scale)
            start[new] = bound + model.start[found] * scale
            size[new] = model.frequency[found] * scale
        low += span * start.astype(U)
        span *= size.astype(U)
        while (settled := _settled(low, span)).any():
            shift = settled.astype(U) << S4
            code = (code << shift) | (words[at] * settled)
            at += settled
            low <<= shift
            span <<= shift
        model.learn(row.copy(), hit2, hit1)
    ids = np.ascontiguousarray(grid.T).reshape(-1)[:n].astype("<u4")
    if zlib.crc32(ids.tobytes()) != ids_crc:
        raise ValueError("decoded token ids don't match their checksum")
    return ids
