"""Sorted runs of byte suffixes: front coding, and merging without comparing known prefixes again."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Length of the longest common prefix; the first ``known`` bytes are known to agree."""
    low, high = known, min(len(one), len(other))
    if one[low:high] == other[low:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if one[low:middle] == other[low:middle]:
            low = middle
        else:
            high = middle
    return low


def front_coded(ordered: Sequence[bytes]) -> tuple[list[int], list[bytes]]:
    """For each string of an ascending run, how much it shares with the one before, and the rest."""
    shared, rest, before = [], [], b""
    for text in ordered:
        same = common_prefix(before, text)
        shared.append(same)
        rest.append(text[same:])
        before = text
    return shared, rest


def merged(runs: Sequence[tuple[Sequence[int], Sequence[bytes]]]) -> Iterator[tuple[int, bytes, int, int]]:
    """Merges front-coded runs with a loser tree.

    Yields (shared, text, run, index) in ascending order of text, ``shared``
    being the common prefix with the text before. Each loser remembers how much
    it shares with the text that beat it. Two contenders with different
    memories are ordered by these alone, and others are compared only behind
    the shared part, so no byte is compared twice on the same path."""
    width = 1
    while width < len(runs):
        width *= 2
    texts: list[bytes | None] = [None] * width
    shared = [0] * width
    index = [-1] * width

    def advance(run: int) -> None:
        index[run] += 1
        if run < len(runs) and index[run] < len(runs[run][0]):
            same = runs[run][0][index[run]]
            texts[run] = (texts[run] or b"")[:same] + runs[run][1][index[run]]
            shared[run] = same
        else:
            texts[run] = None

    def beats(one: int, other: int) -> bool:
        """Whether ``one`` comes first; the loser learns what it shares with the winner."""
        a, b = texts[one], texts[other]
        if a is None or b is None:
            return b is None
        if shared[one] != shared[other]:
            return shared[one] > shared[other]
        same = common_prefix(a, b, shared[one])
        first = a[same:same + 1] <= b[same:same + 1]
        shared[other if first else one] = same
        return first

    for run in range(width):
        advance(run)
    losers = [0] * width
    winners = list(range(width))
    level = width
    while level > 1:
        level //= 2
        ahead = []
        for k in range(level):
            one, other = winners[2 * k], winners[2 * k + 1]
            first = beats(one, other)
            ahead.append(one if first else other)
            losers[level + k] = other if first else one
        winners = ahead
    best = winners[0]
    while texts[best] is not None:
        yield shared[best], texts[best], best, index[best]
        advance(best)
        node = (best + width) // 2
        while node:
            if not beats(best, losers[node]):
                best, losers[node] = losers[node], best
            node //= 2
