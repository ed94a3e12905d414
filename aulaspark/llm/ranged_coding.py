"""Static range asymmetric numeral system (rANS) over arrays of symbols.

One table of symbol frequencies serves all blocks.  A block is coded by many
interleaved lanes that share one stream of 32-bit words: lane i takes the
symbols i, i + lanes, ..., so that one NumPy step codes a symbol of every lane.

Every CHECKPOINT_STEPS steps the coder's lanes and its place in the stream are
kept.  Decoding can start at any of these checkpoints, and each carries the
checksum of the symbols up to the next one.
"""

from __future__ import annotations

import struct
import zlib
from typing import NamedTuple

import numpy as np

LANES = 1024
CHECKPOINT_STEPS = 256
# Lane states stay in [2 ** 31, 2 ** 63), filled up by words of 32 bits.
STATE_BITS, WORD_BITS = 31, np.uint64(32)
LEAST_STATE = np.uint64(1 << STATE_BITS)
# Symbols, steps between checkpoints, lanes.
HEADER = struct.Struct("<qii")
# A checkpoint's place in the stream and the checksum of its symbols.
MARK = np.dtype([("place", "<i8"), ("check", "<u4")])


class Table(NamedTuple):
    """Frequencies that add up to 2 ** bits, and where each symbol's range begins."""

    bits: int
    frequency: np.ndarray
    start: np.ndarray


def frequency_table(counts: np.ndarray) -> Table:
    """A table in which every symbol that occurs keeps a frequency of 1 at least."""
    used = np.flatnonzero(counts)
    # Sixteen times as many places as symbols keep rounding cheap.
    bits = min(STATE_BITS, max(12, int(len(used)).bit_length() + 4))
    total, frequency = 1 << bits, np.zeros(len(counts), np.int64)
    if len(used):
        share = counts[used] / counts[used].sum()
        frequency[used] = np.maximum(1, (share * total).astype(np.int64))
        for symbol in used[np.argsort(-frequency[used], kind="stable")]:
            missing = total - int(frequency.sum())
            if not missing:
                break
            frequency[symbol] = max((frequency[symbol] + 1) // 2, frequency[symbol] + missing)
    start = np.cumsum(frequency) - frequency
    return Table(bits, frequency.astype(np.uint64), start.astype(np.uint64))


def checksum(symbols: np.ndarray) -> int:
    return zlib.crc32(symbols.astype("<u4").tobytes())


def encode(symbols: np.ndarray, table: Table) -> bytes:
    """One block: header, marks, lanes at each checkpoint, stream of words."""
    n = len(symbols)
    lanes = max(1, min(LANES, n))
    steps = -(-n // lanes)
    bits, room = np.uint64(table.bits), np.uint64(STATE_BITS + 32 - table.bits)
    frequency, start = table.frequency[symbols], table.start[symbols]
    if n and not frequency.all():
        raise ValueError("a symbol is missing from the frequency table")
    state = np.full(lanes, LEAST_STATE)
    words, states, behind, written = [], [], [], 0
    # The last symbol is coded first, so that decoding begins with the first.
    for step in range(steps - 1, -1, -1):
        own = slice(step * lanes, min(n, (step + 1) * lanes))
        f = frequency[own]
        x = state[: len(f)]
        full = x >= f << room
        words.append(x[full].astype("<u4"))
        written += len(words[-1])
        x = np.where(full, x >> WORD_BITS, x)
        whole = x // f
        state[: len(f)] = (whole << bits) + (x - whole * f) + start[own]
        if step % CHECKPOINT_STEPS == 0:
            states.append(state.astype("<u8"))
            behind.append(written)
    marks = np.zeros(len(behind), MARK)
    marks["place"] = written - np.array(behind[::-1], np.int64)
    span = lanes * CHECKPOINT_STEPS
    marks["check"] = [checksum(symbols[i : i + span]) for i in range(0, n, span)]
    return b"".join([HEADER.pack(n, CHECKPOINT_STEPS, lanes), marks.tobytes(), *(s.tobytes() for s in states[::-1]), *(w.tobytes() for w in words[::-1])])


class Decoder:
    """Reads blocks that were written with one table."""

    def __init__(self, table: Table):
        self.table = table
        self.symbol = np.repeat(np.arange(len(table.frequency), dtype=np.uint32), table.frequency.astype(np.int64))

    def decode(self, block: bytes) -> np.ndarray:
        """All symbols of a block; raises if they don't match their checksums."""
        n, interval, lanes = HEADER.unpack_from(block)
        count = -(-n // (interval * lanes))
        marks = np.frombuffer(block, MARK, count, HEADER.size)
        at = HEADER.size + marks.nbytes
        states = np.frombuffer(block, "<u8", count * lanes, at).reshape(count, lanes)
        words = np.frombuffer(block, "<u4", offset=at + states.nbytes)
        parts = [
            self._part(states[i], words[mark["place"] :], min(interval * lanes, n - i * interval * lanes), int(mark["check"]))
            for i, mark in enumerate(marks)
        ]
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)

    def _part(self, states: np.ndarray, words: np.ndarray, n: int, check: int) -> np.ndarray:
        """The ``n`` symbols from one checkpoint to the next."""
        state, out, at = states.astype(np.uint64), np.empty(n, np.uint32), 0
        bits, last = np.uint64(self.table.bits), np.uint64((1 << self.table.bits) - 1)
        for first in range(0, n, len(state)):
            x = state[: n - first]
            slot = x & last
            found = self.symbol[slot]
            out[first : first + len(x)] = found
            x = self.table.frequency[found] * (x >> bits) + slot - self.table.start[found]
            empty = np.flatnonzero(x < LEAST_STATE)
            taken = words[at : at + len(empty)]
            if len(taken) < len(empty):
                raise ValueError("a block of symbols ends too early")
            x[empty] = (x[empty] << WORD_BITS) | taken
            state[: len(x)], at = x, at + len(empty)
        if checksum(out) != check:
            raise ValueError("a block of symbols does not match its checksum")
        return out
