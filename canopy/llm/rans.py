"""Range asymmetric numeral system with one static table, for arrays of token ids.

Ids are dealt to ``LANES`` interleaved coders that advance together, so numpy
handles a whole row of them per step.  Each lane holds a 64-bit state and
moves 32 bits at a time to or from the shared stream.  A checkpoint (all states
and the place in the stream) every ``PART`` steps lets a reader start there, so
parts of a block can be decoded on their own and in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANES = 1024
PART = 128
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


@dataclass(frozen=True)
class FrequencyTable:
    """Symbol frequencies scaled to a sum of ``2 ** bits``."""
    bits: int
    frequency: np.ndarray
    before: np.ndarray
    symbol: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> FrequencyTable:
        """From the counts of ids 0, 1, ...; ids that never occur can't be coded."""
        bits = max(16, len(counts).bit_length() + 4)
        total = max(int(counts.sum()), 1)
        scaled = np.where(counts > 0, np.maximum((counts * (float(1 << bits) / total)).astype(np.int64), 1), 0)
        rest = (1 << bits) - int(scaled.sum())
        for s in np.argsort(-scaled, kind="stable"):  # rounding is settled with the most frequent symbols
            change = max(rest, 1 - int(scaled[s]))
            scaled[s] += change
            rest -= change
            if not rest:
                break
        frequency = scaled.astype(np.uint64)
        return cls(bits, frequency, np.cumsum(frequency) - frequency, np.repeat(np.arange(len(counts), dtype=np.uint32), scaled))


def encode(ids: np.ndarray, table: FrequencyTable) -> tuple[bytes, bytes]:
    """The stream, and the checkpoints: for each part its place in the stream and the lanes' states."""
    spare, whole = np.uint64(63 - table.bits), np.uint64(1 << table.bits)
    steps = -(-len(ids) // LANES)
    state = np.full(LANES, _LOW)
    words: list[np.ndarray] = [np.zeros(0, np.uint32)] * steps
    states = []
    for first in reversed(range(0, steps, PART)):
        part = ids[first * LANES:(first + PART) * LANES].astype(np.int64)
        frequency, before = table.frequency[part], table.before[part]
        limit, rest = frequency << spare, whole - frequency
        for start in reversed(range(0, len(part), LANES)):
            row = slice(start, start + LANES)
            f = frequency[row]
            x = state[:len(f)]
            full = x >= limit[row]
            words[first + start // LANES] = x[full].astype(np.uint32)
            x >>= full * _WORD
            x += x // f * rest[row]
            x += before[row]
        states.append(state.copy())
    starts = np.cumsum([0] + [len(w) for w in words])[:-1:PART] if steps else []
    points = [np.concatenate([[np.uint64(at)], lanes]).astype("<u8") for at, lanes in zip(starts, reversed(states))]
    return (np.concatenate(words).astype("<u4").tobytes() if steps else b""), b"".join(p.tobytes() for p in points)


def decode_part(stream: bytes, checkpoints: bytes, part: int, n: int, table: FrequencyTable) -> np.ndarray:
    """The ids of one part of a block of ``n`` ids."""
    size = 8 * (LANES + 1)
    return decode(stream, checkpoints[part * size:(part + 1) * size], min(n - part * PART * LANES, PART * LANES), table)


def decode(stream: bytes, checkpoints: bytes, n: int, table: FrequencyTable) -> np.ndarray:
    """The ids of consecutive parts, ``n`` in all, which advance together."""
    bits, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    points = np.frombuffer(checkpoints, "<u8").reshape(-1, LANES + 1)
    at, state = points[:, 0].astype(np.int64), points[:, 1:].flatten()
    words = np.concatenate([np.frombuffer(stream, "<u4"), np.zeros(LANES, np.uint32)])  # lanes beyond the last id may read on
    parts, steps = len(points), -(-n // LANES)
    out = np.empty((parts, PART, LANES), np.uint32)
    edges = np.arange(parts + 1) * LANES
    for step in range(min(PART, steps)):
        active = parts if (parts - 1) * PART + step < steps else parts - 1  # the last part may be shorter
        x = state[:active * LANES]
        slot = x & mask
        s = table.symbol[slot.view(np.int64)].astype(np.int64)
        out[:active, step] = s.reshape(active, LANES)
        x >>= bits
        x *= table.frequency[s]
        x += slot - table.before[s]
        empty = np.flatnonzero(x < _LOW)
        ends = np.searchsorted(empty, edges[:active + 1])
        used = np.diff(ends)
        x[empty] = x[empty] << _WORD | words[np.arange(len(empty)) + np.repeat(at[:active] - ends[:-1], used)]
        at[:active] += used
    return out.reshape(-1)[:n]
