"""Suffix arrays by induced sorting, and the common prefixes of neighbours in them.

A suffix is *rising* if it is smaller than the one that starts a letter later.
Rising suffixes that follow a falling one (the leftmost ones of their runs) are
sorted first: their stretches are named in order, and if names repeat, the shorter
text of names is sorted by the same method.  All others follow from them in two
passes, so the work grows with the text's length.  With few letters, the passes
handle all suffixes of one letter at once.
"""

from __future__ import annotations

import numpy as np

#: Texts with up to this many letters are handled letter by letter.
FEW_LETTERS = 300


def _rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; the last letter is the unique smallest."""
    differs = np.where(text[1:] != text[:-1], np.arange(len(text) - 1), len(text))
    deciding = np.minimum.accumulate(differs[::-1])[::-1]
    return np.append((text[:-1] < text[1:])[deciding], True)


def _induced(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order of all suffixes that follows from the order of the leftmost rising ones."""
    return (_by_letters if text.max() < FEW_LETTERS else _one_by_one)(text, rising, seeds)


def _by_letters(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    text, not_rising = text.astype(np.int16), ~rising
    letters = int(text.max()) + 1
    ends = np.cumsum(np.bincount(text, minlength=letters))
    starts = np.append(0, ends[:-1])
    falling = starts + np.bincount(text[not_rising], minlength=letters)
    order = np.empty(len(text), np.int64)

    def spread(found: np.ndarray, kind: np.ndarray, at: np.ndarray, step: int) -> None:
        """Put the suffixes that start a letter before ``found`` at the free ends of their letters."""
        earlier = found[found > 0] - 1
        earlier = earlier[kind[earlier]]
        first = text[earlier]
        count = np.bincount(first, minlength=letters)
        rank = np.arange(len(earlier)) - np.repeat(np.cumsum(count) - count, count)
        by_letter = np.argsort(first, kind="stable")
        order[np.repeat(at, count) + step * rank] = earlier[by_letter]
        at += step * count

    by_letter = seeds[np.argsort(text[seeds], kind="stable")]
    of_letter = np.searchsorted(text[by_letter], np.arange(letters + 1))
    at = starts.copy()
    for letter in range(letters):
        done = starts[letter]
        while done < at[letter]:
            done, new = at[letter], order[done:at[letter]]
            spread(new, not_rising, at, 1)
        spread(by_letter[of_letter[letter]:of_letter[letter + 1]], not_rising, at, 1)
    order[0] = len(text) - 1
    at = ends - 1
    for letter in range(letters - 1, -1, -1):
        done = ends[letter] - 1
        while done > at[letter]:
            done, new = at[letter], order[at[letter] + 1:done + 1][::-1]
            spread(new, rising, at, -1)
        spread(order[starts[letter]:falling[letter]][::-1], rising, at, -1)
    return order


def _one_by_one(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    size, count = len(text), np.bincount(text)
    ends = np.cumsum(count)
    # Letter before each suffix, where the suffix that starts there is of the wanted kind; else -1.
    letters = np.append(text[:-1], -1)
    falls = np.concatenate([[-1], np.where(rising[:-1], -1, letters[:-1]), [-1]]).tolist()
    rises = np.concatenate([[-1], np.where(rising[:-1], letters[:-1], -1), [-1]]).tolist()
    first = text[seeds]
    by_letter = np.argsort(first, kind="stable")
    last = np.cumsum(np.bincount(first, minlength=len(count)))
    filled = np.full(size, size)
    filled[ends[first[by_letter]] - last[first[by_letter]] + np.arange(len(seeds))] = seeds[by_letter]
    order, at = filled.tolist(), (ends - count).tolist()
    # Both loops meet the entries that they add further on.
    for suffix in order:
        letter = falls[suffix]
        if letter >= 0:
            order[at[letter]] = suffix - 1
            at[letter] += 1
    at = ends.tolist()
    for suffix in reversed(order):
        letter = rises[suffix]
        if letter >= 0:
            at[letter] -= 1
            order[at[letter]] = suffix - 1
    return np.array(order)


def _same_stretches(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether each stretch of ``text`` equals the one listed before it."""
    same = np.append(False, sizes[1:] == sizes[:-1])
    open_, offset = np.flatnonzero(same), 0
    while len(open_):
        equal = text[starts[open_] + offset] == text[starts[open_ - 1] + offset]
        same[open_[~equal]] = False
        offset += 1
        open_ = open_[equal & (sizes[open_] > offset)]
    return same


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order; ``text`` must end with its unique smallest letter."""
    if len(text) < 2:
        return np.arange(len(text))
    rising = _rising(text)
    leftmost = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    order = _induced(text, rising, leftmost)
    place = np.full(len(text) + 1, -1)
    place[leftmost] = np.arange(len(leftmost))
    ranked = place[order]
    ranked = ranked[ranked >= 0]
    sizes = np.diff(np.append(leftmost, len(text) - 1)) + 1
    names = np.cumsum(~_same_stretches(text, leftmost[ranked], sizes[ranked])) - 1
    if len(names) and names[-1] + 1 < len(names):
        shorter = np.empty(len(names), np.int64)
        shorter[ranked] = names
        ranked = suffix_array(shorter)
    return _induced(text, rising, leftmost[ranked])


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix, by start, how many letters it shares with the one before it in ``order``.

    A suffix shares at least one letter less than the suffix one letter earlier.  So
    only those are compared whose partners differ in the letter before.
    """
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    starts = np.arange(len(text))
    has = before >= 0
    compared = has & ((starts == 0) | (before == 0) | (text[starts - 1] != text[np.maximum(before, 1) - 1]))
    shared = np.zeros(len(text), np.int64)
    open_, length = np.flatnonzero(compared), 0
    while len(open_):
        # The last letter is unique, so two suffixes differ before either ends.
        open_ = open_[text[open_ + length] == text[before[open_] + length]]
        length += 1
        shared[open_] = length
    reach = np.maximum.accumulate(np.where(compared, shared + starts, 0))
    return np.where(has, np.maximum(reach - starts, 0), 0)
