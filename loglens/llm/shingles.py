"""Word shingles as 64-bit hashes, and the sketches that compare their sets.

These are the per-batch helpers of near-duplicate detection: plain numpy over
the rows of one Arrow batch.
"""

import numpy as np
from xxhash import xxh3_64_intdigest

EMPTY_BIN = np.uint64(2**64 - 1)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))]


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``words`` words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    shorter text is one shingle, its whole word sequence; a text without words
    gives the empty set.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    width = min(words, len(tokens))
    runs = np.full(len(tokens) - width + 1, width, np.uint64)
    for i in range(width):
        runs = mix(runs + _STEP) ^ hashes[i : len(hashes) - width + 1 + i]
    return _distinct(mix(runs))


def sketch_sets(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """Similarity sketch of each set, as an array of (sets, bins).

    Two sets agree in any one bin with the probability of their Jaccard
    similarity.  In each of the first ``bins`` rounds every element falls into
    one hashed bin, and a bin keeps its least (round, hash); a set leaves once
    all its bins are full, which takes about ``bins * log(bins) / size``
    rounds.  ``bins`` further rounds put all elements into one given bin each,
    so that even a set of one element fills every bin.  Empty sets keep
    ``EMPTY_BIN`` throughout.
    """
    sketches = np.full((len(sets), bins), EMPTY_BIN, np.uint64)
    flat = sketches.reshape(-1)
    sizes = np.array([len(s) for s in sets], np.int64)
    open_rows = np.flatnonzero(sizes)
    elements = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    for turn in range(2 * bins):
        if not len(open_rows):
            break
        hashed = mix(elements + np.uint64((int(_STEP) * (turn + 1)) % 2**64))
        if turn < bins:
            target = ((hashed >> np.uint64(48)) * np.uint64(bins) >> np.uint64(16)).astype(np.int64)
        else:
            target = turn - bins
        value = (np.uint64(turn) << np.uint64(48)) | (hashed & np.uint64(2**48 - 1))
        np.minimum.at(flat, owner * bins + target, value)
        full = (sketches[open_rows] != EMPTY_BIN).all(axis=1)
        if full.any():
            open_rows = open_rows[~full]
            still = np.zeros(len(sets), bool)
            still[open_rows] = True
            keep = still[owner]
            elements, owner = elements[keep], owner[keep]
    return sketches


def band_keys(sketches: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` sketch bins, as (sets, bands)."""
    bands = sketches.reshape(len(sketches), -1, rows)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2]).copy()
    for i in range(rows):
        keys = mix(keys + _STEP) ^ bands[:, :, i]
    return mix(keys)


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that it is connected with by links, perhaps itself.

    A link is a Jaccard similarity of ``percent`` hundredths or more.  Common
    elements of all pairs are counted by multiplying membership matrices, a few
    thousand elements at a time; elements of a single set are left out.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    elements, owner = np.concatenate(sets), np.repeat(np.arange(count), sizes)
    order = np.argsort(elements, kind="stable")
    elements, owner = elements[order], owner[order]
    new = np.concatenate(([True], elements[1:] != elements[:-1]))
    shared = ~new | ~np.concatenate((new[1:], [True]))
    column = np.cumsum(new[shared]) - 1
    owner = owner[shared]
    common = np.zeros((count, count), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, (start, start + 4096))
        members = np.zeros((count, 4096), np.float32)
        members[owner[low:high], column[low:high] - start] = 1
        common += members @ members.T
    both = common.astype(np.int64)
    near = (100 * both >= percent * (sizes[:, None] + sizes - both)) & (both > 0)
    np.fill_diagonal(near, True)
    first = np.arange(count)
    while True:
        least = np.where(near, first, count).min(axis=1)
        least = least[least]
        if (least == first).all():
            return first
        first = least
