"""Compression of token ids: predictions of three orders mixed for a range coder.

A block of ids is cut into up to 4,096 lanes that are coded side by side, one
id of every lane per step, so that each step is a few array operations.  All
lanes of a block share one model, which learns from every step before the
next; the decoder repeats the same steps.  Blocks share nothing, so each can be
read, checked and, if damaged, lost on its own.

The distribution of the next id mixes three predictions:

* order 0: how often each id came so far in the block;
* order 1: the id that last followed the previous id;
* order 2: the id that last followed the previous two ids.

The latter two add weight to one id each.  How much is learnt: the weight
follows the share of right guesses so far among guesses of equal standing (the
number of times in a row that the guess was right, up to three).
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np

MAGIC = b"TIDS"
_HEAD = struct.Struct("<4sIIII")
_LANES = 4096
_STEPS = 256
_FLOOR = np.uint64(1 << 32)
_TOP = np.uint64(1 << 48)
_WORD = np.uint64(16)
_PAIRS = 1 << 18
#: Counts are halved once their sum passes this.  With the weight of both guesses, at most
#: 16 times the sum each, shares then always fit the narrowest interval.
_MOST_COUNTED = 1 << 25
#: Length of a run of right guesses after a wrong (first four) or right guess, by its length before.
_RUN = np.array([0, 0, 0, 0, 1, 2, 3, 3], np.int32)


class _Model:
    """What coder and decoder have learnt from the steps so far."""

    def __init__(self, lanes: int, ids: int):
        self.counts = np.ones(ids, np.int64)
        # The id that followed an id or a pair, times four, plus the run of right guesses.
        self.follows = (np.zeros(ids, np.int32), np.zeros(_PAIRS, np.int32))
        self.wrong, self.right = np.full((2, 4), 3.0), np.ones((2, 4))
        self.before, self.before_2 = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.recent: list[np.ndarray] = []
        self.outcomes: tuple[list[np.ndarray], list[np.ndarray]] = ([], [])
        self.step = 0
        self._sum()

    def _sum(self) -> None:
        """Take the steps since the last sum into the counts, and the weights of guesses from them."""
        if self.recent:
            self.counts += 16 * np.bincount(np.concatenate(self.recent), minlength=len(self.counts))
            for order, outcomes in enumerate(self.outcomes):
                tally = np.bincount(np.concatenate(outcomes), minlength=8)
                self.wrong[order] += tally[:4]
                self.right[order] += tally[4:]
                outcomes.clear()
            self.recent.clear()
            if self.counts.sum() > _MOST_COUNTED:
                self.counts = np.maximum(self.counts >> 1, 1)
        self.below = np.concatenate(([0], np.cumsum(self.counts)))
        self.total = self.below[-1]
        share = self.right / (self.right + self.wrong)
        self.weight = (self.total * np.minimum(share / (1.001 - share), 16)).astype(np.int64)
        self.slots = None

    def guess(self, lanes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids guessed by orders 1 and 2, and the weight that each guess adds."""
        last = self.before[:lanes]
        self.keys = last, (self.before_2[:lanes] * 40503 ^ last * 9973) & (_PAIRS - 1)
        found = [follows.take(key) for follows, key in zip(self.follows, self.keys)]
        self.guesses = [f >> 2 for f in found]
        self.runs = [f & 3 for f in found]
        return *self.guesses, *(weight.take(run) for weight, run in zip(self.weight, self.runs))

    def interval(self, ids: np.ndarray, one, two, add_one, add_two) -> tuple[np.ndarray, np.ndarray]:
        """Where the share of each id starts, and its size."""
        start = self.below.take(ids) + add_one * (ids > one) + add_two * (ids > two)
        return start, self.counts.take(ids) + add_one * (ids == one) + add_two * (ids == two)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The ids whose counts, laid end to end, cover ``values``."""
        if self.slots is None:
            # The id at the start of each of up to 65,536 equal slots.
            self.shift = max(0, int(self.total).bit_length() - 16)
            starts = -(-self.below >> self.shift)
            self.slots = np.append(np.repeat(np.arange(len(self.counts)), np.diff(starts)), len(self.counts) - 1)
        slot = values >> self.shift
        ids = self.slots.take(slot)
        unsure = np.flatnonzero(ids != self.slots.take(slot + 1))
        ids[unsure] = np.searchsorted(self.below, values[unsure], side="right") - 1
        return ids

    def learn(self, ids: np.ndarray) -> None:
        for follows, key, guess, run, outcomes in zip(self.follows, self.keys, self.guesses, self.runs, self.outcomes):
            outcome = run + 4 * (guess == ids)
            follows[key] = 4 * ids + _RUN.take(outcome)
            outcomes.append(outcome)
        self.before_2[: len(ids)] = self.keys[0]
        self.before[: len(ids)] = ids
        self.recent.append(ids)
        self.step += 1
        if self.step < 8 or self.step % 16 == 0:
            self._sum()


def _shape(size: int) -> tuple[int, int]:
    """Lanes and steps of a block of ``size`` ids."""
    lanes = max(1, min(_LANES, size // _STEPS))
    return lanes, -(-size // lanes)


def _narrow(low: np.ndarray, span: np.ndarray, lanes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Take the top 16 bits off the intervals that have become narrow, until none is.

    Yields the lanes concerned and these bits.  An interval in which they are
    not settled yet is cut short at the border.
    """
    due = np.flatnonzero(span[:lanes] < _FLOOR)
    while len(due):
        lows, spans = low[due], span[due]
        settled = (lows ^ (lows + spans)) < _TOP
        if not settled.all():
            spans = np.where(settled, spans, (~lows + np.uint64(1)) & (_FLOOR - np.uint64(1)))
        spans <<= _WORD
        low[due], span[due] = lows << _WORD, spans
        yield due, lows >> np.uint64(48)
        due = due[spans < _FLOOR]


def encode_block(ids: np.ndarray) -> bytes:
    """One self-contained block: header with checksums of ids and body, words per lane, words."""
    ids = np.ascontiguousarray(ids, "<u4")
    size, alphabet = len(ids), int(ids.max()) + 1 if len(ids) else 1
    if not size:
        return _HEAD.pack(MAGIC, 0, alphabet, zlib.crc32(ids), zlib.crc32(b""))
    lanes, steps = _shape(size)
    model = _Model(lanes, alphabet)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    owners, words = [], []
    for step in range(steps):
        now = ids[step::steps].astype(np.int64)
        one, two, add_one, add_two = model.guess(len(now))
        start, share = model.interval(now, one, two, add_one, add_two)
        unit = span[: len(now)] // (model.total + add_one + add_two).view(np.uint64)
        low[: len(now)] += unit * start.view(np.uint64)
        span[: len(now)] = unit * share.view(np.uint64)
        for due, out in _narrow(low, span, len(now)):
            owners.append(due.astype(np.uint16))
            words.append(out.astype("<u2"))
        model.learn(now)
    for _ in range(4):
        owners.append(np.arange(lanes, dtype=np.uint16))
        words.append((low >> np.uint64(48)).astype("<u2"))
        low <<= _WORD
    owner = np.concatenate(owners)
    counts = np.bincount(owner, minlength=lanes).astype("<u4")
    body = counts.tobytes() + np.concatenate(words)[np.argsort(owner, kind="stable")].tobytes()
    return _HEAD.pack(MAGIC, size, alphabet, zlib.crc32(ids), zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; raises ValueError if it is damaged."""
    if len(block) < _HEAD.size:
        raise ValueError("token block is cut short")
    magic, size, alphabet, checksum, body = _HEAD.unpack_from(block)
    if magic != MAGIC:
        raise ValueError("not a token block")
    if zlib.crc32(memoryview(block)[_HEAD.size :]) != body:
        raise ValueError("token block is damaged")
    ids = np.empty(size, "<u4")
    if size:
        try:
            _decode(block, ids, alphabet)
        except (IndexError, ValueError) as error:
            raise ValueError("token block is damaged") from error
    if zlib.crc32(ids) != checksum:
        raise ValueError("token block fails its checksum")
    return ids


def _decode(block: bytes, ids: np.ndarray, alphabet: int) -> None:
    lanes, steps = _shape(len(ids))
    counts = np.frombuffer(block, "<u4", lanes, _HEAD.size).astype(np.int64)
    words = np.frombuffer(block, "<u2", -1, _HEAD.size + 4 * lanes).astype(np.uint64)
    place = np.cumsum(counts) - counts
    code = np.zeros(lanes, np.uint64)
    for _ in range(4):
        code = code << _WORD | words[place]
        place += 1
    model = _Model(lanes, alphabet)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    for step in range(steps):
        active = len(range(step, len(ids), steps))
        one, two, add_one, add_two = model.guess(active)
        total = model.total + add_one + add_two
        unit = span[:active] // total.view(np.uint64)
        value = np.minimum(((code[:active] - low[:active]) // unit).view(np.int64), total - 1)
        # Take out the weight that each guess adds behind its id's own; a value within it becomes that id's last.
        for guess, add, before in ((one, add_one, add_two * (two < one)), (two, add_two, 0)):
            last = model.below.take(guess + 1) + before - 1
            value -= np.minimum(np.maximum(value - last, 0), add)
        now = model.find(value)
        start, share = model.interval(now, one, two, add_one, add_two)
        low[:active] += unit * start.view(np.uint64)
        span[:active] = unit * share.view(np.uint64)
        for due, _ in _narrow(low, span, active):
            code[due] = code[due] << _WORD | words[place[due]]
            place[due] += 1
        model.learn(now)
        ids[step::steps] = now
