"""Suffix arrays by induced sorting, in numpy.

Suffixes are S-type if they are smaller than the one that starts a character later, else
L-type. The leftmost S-type suffixes (each after an L-type one) are sorted first: their
substrings up to the next one by induction, then the sequence of these substrings' names
recursively, by pairs. From their order that of all others follows in two linear sweeps over
the buckets of first characters, each bucket's suffixes being handled as one array.
"""

from __future__ import annotations

import numpy as np

ALPHABET = 256
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Which suffixes are S-type; the last one is."""
    ends = np.append(np.flatnonzero(text[:-1] != text[1:]), len(text) - 1)  # last place of each run of equal characters
    rising = np.append(text[ends[:-1]] < text[ends[:-1] + 1], True)
    return np.repeat(rising, np.diff(ends, prepend=-1))


def _append(order: np.ndarray, head: np.ndarray, found: np.ndarray, first: np.ndarray, step: int) -> None:
    """Put suffixes at the heads of their characters' buckets, in the order in which they come."""
    by_first = np.argsort(first, kind="stable")
    counts = np.bincount(first, minlength=ALPHABET)
    before = np.cumsum(counts) - counts
    places = np.arange(len(found)) - np.repeat(before, counts)
    order[np.repeat(head, counts) + step * places] = found[by_first]
    head += step * counts


def induce(text: np.ndarray, rising: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in the order that follows from the given order of the leftmost S-type ones."""
    counts = np.bincount(text, minlength=ALPHABET)
    ends = np.cumsum(counts)
    starts = ends - counts
    order = np.empty(len(text), np.int32)
    seeds = leftmost[np.argsort(text[leftmost], kind="stable")]
    seed_ends = np.cumsum(np.bincount(text[leftmost], minlength=ALPHABET))
    present = np.flatnonzero(counts)

    def previous(found: np.ndarray, kind: bool) -> np.ndarray:
        before = found[found > 0] - 1
        return before[rising[before] == kind]

    head = starts.copy()
    for char in present:  # L-type suffixes fill the buckets from the start
        done = starts[char]
        while done < head[char]:
            found = previous(order[done : head[char]], False)
            done = head[char]
            _append(order, head, found, text[found], 1)
        found = previous(seeds[seed_ends[char - 1] if char else 0 : seed_ends[char]], False)
        _append(order, head, found, text[found], 1)
    filled, head = head, ends - 1
    head[text[-1]] -= 1  # the last suffix has none after it to follow from
    order[ends[text[-1]] - 1] = len(text) - 1
    for char in present[::-1]:  # S-type suffixes fill them from the end
        done = ends[char] - 1
        while done > head[char]:
            found = previous(order[head[char] + 1 : done + 1][::-1], True)
            done = head[char]
            _append(order, head, found, text[found], -1)
        found = previous(order[starts[char] : filled[char]][::-1], True)
        _append(order, head, found, text[found], -1)
    return order


def _names_by_pairs(names: np.ndarray, reach: int, depth: int) -> np.ndarray:
    """Ranks of the suffixes of a sequence of names, compared up to ``depth`` names."""
    count = int(names.max()) + 1
    if reach >= depth or count == len(names):
        return names
    following = np.zeros(len(names), np.int64)
    following[:-reach] = names[reach:] + 1
    return _names_by_pairs(np.unique(names * (count + 1) + following, return_inverse=True)[1], 2 * reach, depth)


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Starts of the suffixes of a byte array in sorted order.

    The text must end with its smallest byte, found nowhere else unless ``depth`` is given.
    With ``depth``, suffixes are only compared that far, and equal beginnings stay together.
    """
    rising = smaller_than_next(text)
    leftmost = (np.flatnonzero(rising[1:] & ~rising[:-1]) + 1).astype(np.int32)
    if len(leftmost) > 1:
        by_substring = induce(text, rising, leftmost)
        number = np.full(len(text), -1, np.int32)
        number[leftmost] = np.arange(len(leftmost))
        sorted_numbers = number[by_substring]
        sorted_numbers = sorted_numbers[sorted_numbers >= 0]
        ends = np.append(leftmost[1:] + 1, len(text))
        names = np.empty(len(leftmost), np.int64)
        names[sorted_numbers] = np.cumsum(_differs(text, leftmost[sorted_numbers], ends[sorted_numbers]))
        reach = len(leftmost) if depth is None else depth // 2 + 1  # a substring is at least two characters long
        leftmost = leftmost[np.argsort(_names_by_pairs(names, 1, reach), kind="stable")]
    return induce(text, rising, leftmost)


def _differs(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each substring differs from the one before it, by length and hash; the first does not."""
    with np.errstate(over="ignore"):
        power = np.cumprod(np.full(len(text) + 1, HASH_BASE))
        sums = np.concatenate([[np.uint64(0)], np.cumsum((text.astype(np.uint64) + np.uint64(1)) * power[:-1])])
        inner = sums[ends] - sums[starts]
        # aligned to a common power, hashes of neighbours can be compared
        same = inner[1:] * power[starts[:-1]] == inner[:-1] * power[starts[1:]]
    return np.concatenate([[False], ~same | (np.diff(ends - starts) != 0)])


def common_prefixes(text: np.ndarray, order: np.ndarray, places: np.ndarray, longest: int) -> np.ndarray:
    """Length of the prefix that each of the given suffixes shares with the one before it in order.

    ``places`` ascend. Taken in the order of the text, a length is one less than its left
    neighbour's wherever both have neighbouring predecessors; only the others are compared,
    up to ``longest`` characters.
    """
    before = np.full(len(text), -1, np.int32)
    before[order[1:]] = order[:-1]
    other = before[places]
    follows = np.zeros(len(places), bool)
    follows[1:] = (np.diff(places) == 1) & (np.diff(other) == 1) & (other[:-1] >= 0)
    follows[1:] &= text[places[:-1]] == text[other[:-1]]
    run_start = np.maximum.accumulate(np.where(follows, 0, np.arange(len(places))))
    far = places - places[run_start] >= longest // 2  # compare anew before the limit on compared characters shows
    compared = np.flatnonzero(~follows | far)
    padded = np.concatenate([text, np.zeros(longest + 8, np.uint8)])
    eight = np.ndarray(len(padded) - 7, np.dtype("<u8"), padded, strides=(1,))
    lengths, rows = np.zeros(len(places), np.int32), compared[other[compared] >= 0]
    for start in range(0, longest, 8):
        apart = eight[places[rows] + start] ^ eight[other[rows] + start]
        lowest = apart & (~apart + np.uint64(1))
        lengths[rows] = start + np.where(apart == 0, 8, np.bitwise_count(lowest - np.uint64(1)) // 8)
        rows = rows[apart == 0]
    base = np.maximum.accumulate(np.where(~follows | far, np.arange(len(places)), 0))
    return np.maximum(lengths[base] - (places - places[base]), 0)
