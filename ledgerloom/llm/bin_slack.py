"""Minimum bin slack packing (Gupta and Ho, 1999), planned from a histogram of sequence lengths.

Each window is seeded with the longest remaining sequence (Fleszar and Hindi, 2002), and subset-sum
selects the multiset of remaining lengths that fills it best. That *pattern* is repeated as often as
the counts allow, which more than halves the count of one length and leaves it below the capacity.
The number of patterns is therefore bounded by the capacity, regardless of the number of sequences.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple


class SlotRange(NamedTuple):
    """Output positions for sequences of one length across the repeats of one pattern.

    Sequences of each length are ranked from 0. Ranks in [`first_rank`, `end_rank`) are placed in
    contiguous groups of `per_window`, starting at output token `position`, every `stride` tokens.
    """

    length: int
    first_rank: int
    end_rank: int
    per_window: int
    position: int
    stride: int


def find_best_fill(
    capacity: int, lengths: Iterable[int], counts: Mapping[int, int]
) -> Counter[int]:
    """Return the sequence counts by length that best fill `capacity`, preferring earlier lengths.

    Bit n of `sums` is set if some subset has total length n. Each count is split into batches of
    1, 2, 4 and so on, and the bitset before each batch is saved for backtracking.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    batches = []
    for length in lengths:
        remaining = min(counts[length], capacity // length)
        batch_size = 1
        while remaining:
            batches.append((length, batch_size, sums))
            sums |= sums << length * batch_size & capacity_mask
            remaining -= batch_size
            batch_size = min(2 * batch_size, remaining)
        if sums >> capacity:
            break
    total, selected = sums.bit_length() - 1, Counter()
    for length, batch_size, previous_sums in reversed(batches):
        if not previous_sums >> total & 1:
            selected[length] += batch_size
            total -= length * batch_size
    return selected


def generate_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each pattern, as sequence counts by length, and the number of windows that use it."""
    counts = dict(histogram)
    lengths = sorted(histogram)
    while lengths:
        seed_length = lengths[-1]
        free_space = capacity - lengths[-1]
        counts[seed_length] -= 1
        fill = find_best_fill(
            free_space, reversed(lengths[: bisect_right(lengths, free_space)]), counts
        )
        counts[seed_length] += 1
        pattern = Counter([seed_length]) + fill
        repeats = min(
            counts[length] // per_window for length, per_window in pattern.items()
        )
        for length, per_window in pattern.items():
            counts[length] -= per_window * repeats
            if not counts[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield pattern, repeats


def plan_slots(
    histogram: Mapping[int, int], capacity: int, max_slack: int
) -> list[SlotRange]:
    """Assign every sequence an output position, where window n starts at token n * `capacity`.

    Patterns with more than `max_slack` unused tokens are placed last and concatenated without
    padding, so their sequences can cross window boundaries.
    """

    def count_tokens(pattern: Counter[int]) -> int:
        return sum(length * per_window for length, per_window in pattern.items())

    slots, next_rank, start = [], Counter(), 0
    for pattern, repeats in sorted(
        generate_packing_patterns(histogram, capacity),
        key=lambda p: -count_tokens(p[0]),
    ):
        stride = (
            capacity
            if capacity - count_tokens(pattern) <= max_slack
            else count_tokens(pattern)
        )
        position = start
        for length, per_window in sorted(pattern.items(), reverse=True):
            end_rank = next_rank[length] + per_window * repeats
            slots.append(
                SlotRange(
                    length, next_rank[length], end_rank, per_window, position, stride
                )
            )
            next_rank[length], position = end_rank, position + length * per_window
        start += stride * repeats
    return slots
