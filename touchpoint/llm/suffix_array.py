"""Suffix arrays by induced sorting, and common prefixes in text order."""

from __future__ import annotations

import numpy as np

#: With fewer symbols than this, buckets are large enough to be worth scanning as arrays.
FEW = 1024


def _ends_of_runs(symbols: np.ndarray) -> np.ndarray:
    """For each place, the last place of the run of equal symbols that it is in."""
    last = np.append(symbols[:-1] != symbols[1:], True)
    ends = np.flatnonzero(last)
    return np.repeat(ends, np.diff(ends, prepend=-1))


def _induced(symbols: list[int], larger: list[bool], sizes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Order all suffixes from the order of those in `starts`, in two scans.

    larger: whether a suffix is larger than the next one. The first scan places these from the left of
    their bucket, the second all others from the right.
    """
    ends = np.cumsum(sizes)
    order = [0] * len(symbols)
    tail = ends.tolist()
    for at in reversed(starts.tolist()):
        symbol = symbols[at]
        tail[symbol] -= 1
        order[tail[symbol]] = at
    head = (ends - sizes).tolist()
    # place 0 in `order` means unset too: the suffix before it is the final one, which is never larger
    for at in order:
        if larger[at - 1]:
            symbol = symbols[at - 1]
            order[head[symbol]] = at - 1
            head[symbol] += 1
    tail = ends.tolist()
    for place in range(len(order) - 1, -1, -1):
        at = order[place]
        if at and not larger[at - 1]:
            symbol = symbols[at - 1]
            tail[symbol] -= 1
            order[tail[symbol]] = at - 1
    order[0] = len(symbols) - 1
    return np.array(order, np.int64)


def _induced_by_bucket(symbols: np.ndarray, larger: np.ndarray, sizes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The same as _induced, for few different symbols: what a bucket holds by now is scanned at once."""
    ends = np.cumsum(sizes)
    heads, order = ends - sizes, np.zeros(len(symbols), np.int64)

    def placed(found: np.ndarray, edge: np.ndarray, way: int) -> None:
        """Put suffixes in their buckets one by one, from `edge` on to the right (way 1) or left (-1)."""
        by_symbol = np.argsort(symbols[found], kind="stable")
        found = found[by_symbol]
        counts = np.bincount(symbols[found], minlength=len(sizes))
        rank = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
        order[np.repeat(edge, counts) + way * rank - (way < 0)] = found
        edge += way * counts

    def before(scanned: np.ndarray, is_larger: bool) -> np.ndarray:
        scanned = scanned[scanned > 0] - 1
        return scanned[larger[scanned] == is_larger]

    start = ends.copy()
    placed(starts[::-1], start, -1)
    head, tail = heads.copy(), ends.copy()
    for symbol in range(len(sizes)):
        done = heads[symbol]
        while done < head[symbol]:
            scanned, done = order[done : head[symbol]], head[symbol]
            placed(before(scanned, True), head, 1)
        placed(before(order[start[symbol] : ends[symbol]], True), head, 1)
    order[0] = len(symbols) - 1
    tail[0] = 0
    placed(before(order[:1], False), tail, -1)
    for symbol in range(len(sizes) - 1, 0, -1):
        done = ends[symbol]
        while done > tail[symbol]:
            scanned, done = order[tail[symbol] : done][::-1], tail[symbol]
            placed(before(scanned, False), tail, -1)
        placed(before(order[heads[symbol] : head[symbol]][::-1], False), tail, -1)
    return order


def _differs(symbols: np.ndarray, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the stretches of `lengths` symbols at a and b differ."""
    differ, on, k = np.zeros(len(a), bool), np.arange(len(a)), 0
    while len(on):
        apart = symbols[a[on] + k] != symbols[b[on] + k]
        differ[on[apart]] = True
        k += 1
        on = on[~apart & (lengths[on] > k)]
    return differ


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The order of all suffixes of `symbols`, whole numbers of which the last is 0 and the only 0.

    A suffix smaller than the next but not than the one before it is leftmost smaller. These are
    sorted by the stretch up to the next such one, then, where stretches are equal, by the suffix
    array of the sequence of stretches; the order of all others is induced from them in linear time.
    """
    n = len(symbols)
    if n == 1:
        return np.zeros(1, np.int64)
    ends = _ends_of_runs(symbols)
    larger = symbols[ends] > symbols[np.minimum(ends + 1, n - 1)]
    leftmost = np.flatnonzero(~larger[1:] & larger[:-1]) + 1
    sizes = np.bincount(symbols)
    if len(sizes) < FEW:
        induced, given = _induced_by_bucket, (symbols.astype(np.int16), larger, sizes)
    else:
        induced, given = _induced, (symbols.tolist(), larger.tolist(), sizes)
    order = induced(*given, leftmost)

    number = np.full(n, -1)
    number[leftmost] = np.arange(len(leftmost))
    ranked = number[order]
    ranked = ranked[ranked >= 0]
    lengths = np.append(np.diff(leftmost) + 1, 1)
    a, b = ranked[:-1], ranked[1:]
    new = lengths[a] != lengths[b]
    same = np.flatnonzero(~new)
    new[same] = _differs(symbols, leftmost[a[same]], leftmost[b[same]], lengths[a[same]])
    names = np.empty(len(leftmost), np.int64)
    names[ranked] = np.concatenate([[0], np.cumsum(new)])
    if names.max() + 1 < len(names):
        ranked = suffix_array(names)
    return induced(*given, leftmost[ranked])


def common_prefixes(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many symbols each suffix shares with the one before it in `order`, by position in the text.

    If the symbols before both are equal too, the value is one less than that of the position before;
    only the others are compared.
    """
    n = len(symbols)
    previous = np.empty(n, np.int64)
    previous[order] = np.concatenate([[n - 1], order[:-1]])
    compared = np.append(True, symbols[:-1] != symbols[previous[1:] - 1]) | (previous == 0)
    compared[order[0]] = True
    at = np.flatnonzero(compared)
    values, on, k = np.zeros(len(at), np.int64), np.flatnonzero(at != order[0]), 0
    while len(on):
        on = on[symbols[at[on] + k] == symbols[previous[at[on]] + k]]
        k += 1
        values[on] = k
    last = np.cumsum(compared) - 1
    return values[last] - (np.arange(n) - at[last])
