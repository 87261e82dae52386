"""Adaptive range coder for token ids, many independent blocks at once.

Every block starts with an empty model and is coded by itself.  Three
predictions share the range at each id: the id that last followed the two ids
before it (order 2), the one that last followed the id before it (order 1), and
frequencies of id classes (order 0).  How often each came true, by how often it
did in a row before, sets its share; shares follow the counts at the end of
every stretch of ids.  One step codes the same position of all blocks with
array operations.  The coder's state has 48 bits, which doubles hold exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

IDS = 1 << 16
SLOTS = 512  # remembered contexts of each order in a block
SHARES = 1 << 16  # the range is divided in so many parts
QUANTA = 2048  # and what the guesses leave of it in so many
MOST_KNOWN = SHARES - 2 * QUANTA  # leaves every class a part at least
WHOLE, DIGIT, LOWER = 2.0**48, 2.0**16, 2.0**32
STATES = 16  # times in a row, 0 to 3, that each of the two guesses was right

# Ids are classed by the leading bits of id + 32, so classes grow wider as ids grow rarer.
SHIFTED = np.arange(IDS) + 32
FREE_BITS = np.floor(np.log2(SHIFTED)).astype(np.int64) - 4
CLASS_OF = (FREE_BITS - 1) * 16 + (SHIFTED >> FREE_BITS) - 16
CLASSES = int(CLASS_OF[-1]) + 1
FIRST_ID = np.searchsorted(CLASS_OF, np.arange(CLASSES)).astype(np.float64)
WIDTH = 2.0 ** FREE_BITS[FIRST_ID.astype(np.int64)]


def stretches(length: int) -> Iterator[tuple[int, int]]:
    """Positions between which the shares stay as they are: short at first, then up to 256 ids."""
    start, size = 0, 16
    while start < length:
        yield start, min(start + size, length)
        start, size = start + size, min(2 * size, 256)


class Predictions:
    """The models of ``lanes`` blocks."""

    def __init__(self, lanes: int):
        self.lane = np.arange(lanes)
        self.followers = [np.zeros(lanes * SLOTS, np.int32) for _ in range(2)]  # id * 4 + times in a row
        self.came_true = np.tile([1, 1, 4], (lanes, STATES, 1))
        self.counts = np.ones((lanes, CLASSES), np.int64)
        self.set_shares()

    def set_shares(self) -> None:
        """``first`` and ``known``: where the guesses' shares end, by state; ``until``: where each class begins and the last ends."""
        ends = np.cumsum(self.came_true, axis=2)
        self.first, self.known = (np.floor(ends[:, :, i] * (MOST_KNOWN / ends[:, :, 2])).ravel() for i in range(2))
        sums = np.cumsum(self.counts, axis=1)
        until = np.zeros((len(sums), CLASSES + 1))
        until[:, 1:] = np.floor(sums * ((QUANTA - CLASSES) / sums[:, -1:])) + np.arange(1, CLASSES + 1)
        until[:, -1] = QUANTA
        self.until = until

    def learn(self, ids: np.ndarray, states: np.ndarray, right: np.ndarray) -> None:
        """Count a stretch (positions by blocks): ``right`` is 0 or 1 for the guess that was right, else 2."""
        seen = np.bincount(((self.lane * STATES + states) * 3 + right).ravel(), minlength=self.came_true.size)
        self.came_true += seen.reshape(self.came_true.shape)
        self.counts += 8 * np.bincount((self.lane * CLASSES + CLASS_OF[ids]).ravel(), minlength=self.counts.size).reshape(self.counts.shape)
        self.set_shares()

    def contexts(self, last: np.ndarray, older: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slots of the two ids before, and of the last one."""
        mixed = last * 40503
        base = self.lane * SLOTS
        return (mixed + older * 30011 >> 3 & SLOTS - 1) + base, (mixed >> 2 & SLOTS - 1) + base


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Code each row of ``ids`` (blocks by positions, ids below 65,536) by itself."""
    lanes, length = ids.shape
    model = Predictions(lanes)
    low, size = np.zeros(lanes), np.full(lanes, WHOLE)
    room = 2 * length + 3
    digits, at = np.zeros(lanes * room, np.float32), np.arange(lanes) * room
    padded = np.zeros((length + 2, lanes), np.int64)
    padded[2:] = ids.T

    def narrow(unit: np.ndarray, start: np.ndarray, width: np.ndarray) -> None:
        """Go on with a part of the range; where it is small, write out the upper digit, which may carry."""
        nonlocal low, size, at
        low += unit * start
        size = unit * width
        small = size < LOWER
        upper = np.floor(low / LOWER)
        digits[at] = upper
        at += small
        grow = np.where(small, DIGIT, 1.0)
        low = (low - upper * (small * LOWER)) * grow
        size *= grow

    for begin, end in stretches(length):
        column = padded[begin + 2:end + 2]
        slots = model.contexts(padded[begin + 1:end + 1], padded[begin:end])
        found = np.empty((2, *column.shape), np.int32)
        for table, places, out in zip(model.followers, slots, found, strict=True):
            for step, place in enumerate(places):
                had = table.take(place, out=out[step], mode="clip")
                run = np.minimum((had & 3) + 1, 3)
                table[place] = column[step] * 4 + run * (had >> 2 == column[step])
        states = (found[0] & 3) * 4 + (found[1] & 3)
        right = np.where(found[0] >> 2 == column, 0, np.where(found[1] >> 2 == column, 1, 2))
        by_state = model.lane * STATES + states
        first, known = model.first[by_state], model.known[by_state]
        kind = CLASS_OF[column]
        by_class = model.lane * (CLASSES + 1) + kind
        until, left = model.until.ravel(), SHARES - known
        start = np.choose(right, [0.0, first, known + np.floor(left * until[by_class] / QUANTA)])
        stop = np.choose(right, [first, known, known + np.floor(left * until[by_class + 1] / QUANTA)])
        parts = np.where(right == 2, WIDTH[kind], 1.0)
        offset = np.where(right == 2, column - FIRST_ID[kind], 0.0)
        for a, width, many, place in zip(start, stop - start, parts, offset, strict=True):
            narrow(np.floor(size / SHARES), a, width)
            narrow(np.floor(size / many), place, 1.0)
        model.learn(column, states, right)
    for _ in range(3):
        upper = np.floor(low / LOWER)
        digits[at] = upper
        at += 1
        low = (low - upper * LOWER) * DIGIT
    rows = digits.astype(np.uint32).reshape(lanes, room)
    return [with_carries(row[:n]) for row, n in zip(rows, at - np.arange(lanes) * room, strict=True)]


def with_carries(digits: np.ndarray) -> bytes:
    """Digits of 16 bits, some with a carry above them, as one long number."""
    plain, carries = (x.astype(">u2").tobytes() for x in (digits & 0xFFFF, digits >> 16))
    return (int.from_bytes(plain) + (int.from_bytes(carries) << 16)).to_bytes(len(plain))


@np.errstate(over="ignore", invalid="ignore")  # damaged blocks can lead anywhere; their checksums tell
def decode_blocks(blocks: list[bytes], length: int) -> np.ndarray:
    """The ids of blocks that were coded with this length."""
    lanes = len(blocks)
    model = Predictions(lanes)
    room = max(map(len, blocks), default=0) // 2 + 4
    words = np.zeros((lanes, room), np.float32)
    for row, block in zip(words, blocks, strict=True):
        row[:len(block) // 2] = np.frombuffer(block, ">u2")
    code = words[:, :3].astype(np.float64) @ [LOWER, DIGIT, 1.0]  # less the lower end of the range
    words, at, size = words.ravel(), np.arange(lanes) * room + 3, np.full(lanes, WHOLE)
    ids = np.zeros((length + 2, lanes), np.int64)

    def narrow(unit: np.ndarray, start: np.ndarray, width: np.ndarray) -> None:
        nonlocal code, size, at
        code -= unit * start
        size = unit * width
        small = size < LOWER
        grow = np.where(small, DIGIT, 1.0)
        size *= grow
        code *= grow
        code += words.take(at, mode="clip") * small
        at += small

    for begin, end in stretches(length):
        until = model.until.ravel()
        classes = np.repeat(np.tile(np.arange(CLASSES, dtype=np.uint8), lanes), np.diff(model.until).astype(np.int64).ravel())
        by_quantum, by_class, by_state = model.lane * QUANTA, model.lane * (CLASSES + 1), model.lane * STATES
        states, right = np.empty((2, end - begin, lanes), np.int64)
        for step in range(begin, end):
            slots = model.contexts(ids[step + 1], ids[step])
            found = [table.take(place, mode="clip") for table, place in zip(model.followers, slots, strict=True)]
            runs, guesses = [f & 3 for f in found], [f >> 2 for f in found]
            state = runs[0] * 4 + runs[1]
            first, known = (x.take(by_state + state, mode="clip") for x in (model.first, model.known))
            unit = np.floor(size / SHARES)
            value = np.floor(code / unit)
            is_first, is_known = value < first, value < known
            left = SHARES - known
            quantum = np.clip(((value - known + 1) * QUANTA - 1) / left, 0, QUANTA - 1).astype(np.int64)
            kind = classes.take(by_quantum + quantum, mode="clip").astype(np.int64)
            place = by_class + kind
            start = np.where(is_known, np.where(is_first, 0.0, first), known + np.floor(left * until.take(place, mode="clip") / QUANTA))
            stop = np.where(is_known, np.where(is_first, first, known), known + np.floor(left * until.take(place + 1, mode="clip") / QUANTA))
            narrow(unit, start, stop - start)
            unit = np.floor(size / np.where(is_known, 1.0, WIDTH.take(kind, mode="clip")))
            offset = np.floor(code / unit)
            narrow(unit, offset, 1.0)
            column = np.where(is_known, np.where(is_first, guesses[0], guesses[1]), (FIRST_ID.take(kind, mode="clip") + offset).astype(np.int64))
            column &= IDS - 1
            for table, slot, guess, run in zip(model.followers, slots, guesses, runs, strict=True):
                table[slot] = column * 4 + np.minimum(run + 1, 3) * (guess == column)
            ids[step + 2], states[step - begin] = column, state
            right[step - begin] = np.where(is_first, 0, np.where(is_known, 1, 2))
        model.learn(ids[begin + 2:end + 2], states, right)
    return ids[2:].T.astype(np.uint16)
