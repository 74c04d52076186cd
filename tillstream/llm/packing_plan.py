"""Plan sequence packing from a histogram of item lengths.

An *item* is a document, or a chunk of a document that exceeds the largest window. Items of equal
length are interchangeable, so the plan's size depends on the largest window, not the corpus size.
"""

import itertools
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple


@dataclass(frozen=True)
class Tiers:
    """The context sizes to train on and the batch shape of a training step.

    In each step, each of the ``devices`` gets same-size sequences totalling at most ``device_tokens``.
    """

    windows: tuple[int, ...] = (256, 512, 1024, 2048)
    devices: int = 8
    device_tokens: int = 16_384

    def __post_init__(self):
        is_ascending = list(self.windows) == sorted(set(self.windows))
        if not (
            self.windows and is_ascending and self.windows[0] > 0 and self.devices > 0
        ):
            raise ValueError(f"windows must ascend, and all sizes be positive: {self}")
        if self.device_tokens < self.windows[-1]:
            raise ValueError(
                "a device must hold at least one sequence of the longest window"
            )

    def window_for(self, length: int) -> int:
        return self.windows[bisect_left(self.windows, length)]


class PackingPattern(NamedTuple):
    """A layout shared by ``sequences`` sequences.

    ``whole`` maps item length to the number of unsplit items per sequence. These are followed by
    ``cut`` tokens from items that may be split.
    """

    window: int
    whole: dict[int, int]
    cut: int
    sequences: int

    @property
    def attention_cost(self) -> int:
        return (
            sum(count * length**2 for length, count in self.whole.items()) + self.cut**2
        )


class PlacementRange(NamedTuple):
    """Maps a token range from items of one ``length`` to positions in sequences.

    All items are numbered in order of length, and item n starts at position n * length. Positions
    from ``begin`` to ``end`` are split into cells of ``cell`` tokens, aligned to ``origin``. The
    cells are assigned round-robin to ``sequences`` sequences starting at ``first_sequence``, and
    stored contiguously in each from ``first_offset``.
    """

    length: int
    begin: int
    end: int
    origin: int
    cell: int
    first_sequence: int
    sequences: int
    first_offset: int
    window: int


class Schedule(NamedTuple):
    """The training steps for a tier, whose sequences are numbered by descending attention cost."""

    window: int
    tier_start: int
    first_step: int
    steps: int


def plan_packing(
    histogram: Mapping[int, int], tiers: Tiers
) -> tuple[list[PlacementRange], list[Schedule]]:
    """Place all items so that every sequence but one is exactly full."""
    patterns = _fill_gaps(list(_fit_whole_items(histogram, tiers)), tiers)
    patterns.sort(key=lambda pattern: (-pattern.window, -pattern.attention_cost))
    return list(_iter_placement_ranges(patterns, histogram)), list(
        _iter_schedules(patterns, tiers)
    )


def _fit_whole_items(
    histogram: Mapping[int, int], tiers: Tiers
) -> Iterator[PackingPattern]:
    """Pack items first-fit decreasing, using the tier of the longest remaining item for each window."""
    remaining_counts = Counter(histogram)
    lengths = sorted(histogram)
    while lengths:
        free_tokens = window = tiers.window_for(lengths[-1])
        item_counts, index = {}, len(lengths)
        while index := bisect_right(lengths, free_tokens, hi=index):
            index -= 1
            length = lengths[index]
            item_counts[length] = min(remaining_counts[length], free_tokens // length)
            free_tokens -= length * item_counts[length]
        num_sequences = min(
            remaining_counts[length] // count for length, count in item_counts.items()
        )
        yield PackingPattern(window, item_counts, free_tokens, num_sequences)
        for length, count in item_counts.items():
            remaining_counts[length] -= count * num_sequences
            if not remaining_counts[length]:
                del lengths[bisect_left(lengths, length)]


def _fill_gaps(patterns: list[PackingPattern], tiers: Tiers) -> list[PackingPattern]:
    """Drop just enough of the least-filled sequences for their items to fill the gaps in the rest."""
    remaining_tokens = sum(
        (pattern.window - pattern.cut) * pattern.sequences for pattern in patterns
    )
    selected_patterns = []
    for pattern in sorted(patterns, key=lambda pattern: pattern.cut / pattern.window):
        if num_sequences := min(pattern.sequences, remaining_tokens // pattern.window):
            selected_patterns.append(pattern._replace(sequences=num_sequences))
            remaining_tokens -= num_sequences * pattern.window
    if remaining_tokens:
        selected_patterns.append(
            PackingPattern(tiers.window_for(remaining_tokens), {}, remaining_tokens, 1)
        )
    return selected_patterns


def _iter_placement_ranges(
    patterns: list[PackingPattern], histogram: Mapping[int, int]
) -> Iterator[PlacementRange]:
    lengths = sorted(histogram)
    item_offsets = list(
        itertools.accumulate((histogram[length] for length in lengths), initial=0)
    )
    cursors = {length: first * length for length, first in zip(lengths, item_offsets)}
    ends = {length: last * length for length, last in zip(lengths, item_offsets[1:])}
    sequence_starts = list(
        itertools.accumulate((pattern.sequences for pattern in patterns), initial=0)
    )

    for (window, item_counts, _, num_sequences), start in zip(
        patterns, sequence_starts
    ):
        offset = 0
        for length, count in item_counts.items():
            begin = cursors[length]
            cursors[length] = end = begin + length * count * num_sequences
            yield PlacementRange(
                length, begin, end, begin, length, start, num_sequences, offset, window
            )
            offset += length * count

    # Treat the remaining items as one token stream and split it across the gaps.
    for (window, item_counts, gap_size, num_sequences), start in zip(
        patterns, sequence_starts
    ):
        offset = sum(length * count for length, count in item_counts.items())
        filled_tokens = 0
        while filled_tokens < gap_size * num_sequences:
            while cursors[lengths[-1]] == ends[lengths[-1]]:
                lengths.pop()
            length = lengths[-1]
            begin = cursors[length]
            cursors[length] = end = min(
                ends[length], begin + gap_size * num_sequences - filled_tokens
            )
            yield PlacementRange(
                length,
                begin,
                end,
                begin - filled_tokens,
                gap_size,
                start,
                num_sequences,
                offset,
                window,
            )
            filled_tokens += end - begin


def _iter_schedules(patterns: list[PackingPattern], tiers: Tiers) -> Iterator[Schedule]:
    tier_start = first_step = 0
    for window, tier_patterns in itertools.groupby(
        patterns, lambda pattern: pattern.window
    ):
        num_sequences = sum(pattern.sequences for pattern in tier_patterns)
        num_steps = -(-num_sequences // (tiers.device_tokens // window * tiers.devices))
        yield Schedule(window, tier_start, first_step, num_steps)
        tier_start = tier_start + num_sequences
        first_step = first_step + num_steps
