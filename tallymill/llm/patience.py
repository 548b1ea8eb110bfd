"""Patience diff: align two sequences on the elements that occur exactly once in each."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from typing import NamedTuple

from tallymill.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


class MatchingBlock(NamedTuple):
    """A run of ``length`` matching elements starting at index ``later`` in one sequence and ``earlier`` in the other."""

    later: int
    earlier: int
    length: int


def find_matching_blocks(
    later: Sequence[Hashable], earlier: Sequence[Hashable]
) -> list[MatchingBlock]:
    """Return the aligned runs of equal elements, in the order they appear in both sequences.

    The common prefix and suffix of a range are matched first. The longest common subsequence of the elements that are
    unique on both sides then splits the remainder into smaller ranges, which are aligned in the same way.
    """
    matches = []
    ranges = [(0, len(later), 0, len(earlier))]
    while ranges:
        later_low, later_high, earlier_low, earlier_high = ranges.pop()
        while (
            later_low < later_high
            and earlier_low < earlier_high
            and later[later_low] == earlier[earlier_low]
        ):
            matches.append((later_low, earlier_low))
            later_low = later_low + 1
            earlier_low = earlier_low + 1
        while (
            later_low < later_high
            and earlier_low < earlier_high
            and later[later_high - 1] == earlier[earlier_high - 1]
        ):
            later_high = later_high - 1
            earlier_high = earlier_high - 1
            matches.append((later_high, earlier_high))
        if later_low == later_high or earlier_low == earlier_high:
            continue
        later_unique, earlier_unique = _unique_positions(
            later, later_low, later_high
        ), _unique_positions(earlier, earlier_low, earlier_high)
        if anchors := _longest_increasing_subsequence(
            [
                (pos, earlier_unique[element])
                for element, pos in later_unique.items()
                if element in earlier_unique
            ]
        ):
            matches += anchors
            gaps = zip(
                [(later_low - 1, earlier_low - 1), *anchors],
                [*anchors, (later_high, earlier_high)],
            )
            ranges += [
                (start[0] + 1, stop[0], start[1] + 1, stop[1]) for start, stop in gaps
            ]
    return _merge_matches(sorted(matches))


def _unique_positions(
    elements: Sequence[Hashable], low: int, high: int
) -> dict[Hashable, int]:
    counts = Counter(elements[low:high])
    return {
        elements[pos]: pos for pos in range(low, high) if counts[elements[pos]] == 1
    }


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs with increasing second values, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    node = chains[-1] if chains else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _merge_matches(matches: list[tuple[int, int]]) -> list[MatchingBlock]:
    blocks: list[MatchingBlock] = []
    for later_pos, earlier_pos in matches:
        if (
            blocks
            and later_pos - blocks[-1].later
            == earlier_pos - blocks[-1].earlier
            == blocks[-1].length
        ):
            blocks[-1] = blocks[-1]._replace(length=blocks[-1].length + 1)
        else:
            blocks.append(MatchingBlock(later_pos, earlier_pos, 1))
    return blocks
