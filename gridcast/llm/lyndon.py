"""Vectorised Lyndon array construction using the grouping phase of Baier's suffix sorting.

A Lyndon word is lexicographically smaller than all its proper suffixes. The Lyndon array holds the
length of the longest Lyndon word starting at each position. Baier, "Linear-time suffix sorting: a
new approach for suffix array construction" (2016), computes it as an intermediate step without
comparing suffixes. Each position has a *context*, initially its own symbol, and positions with
equal contexts form a group. Groups are processed in descending order: each context is finalised
and appended to the context on its left, which moves to a new group just above its previous one.
"""

import numpy as np

from gridcast.llm.segments import (
    bounds_from_sizes,
    concat_ranges,
    find_segments,
    sizes_from_starts,
)


class _ContextGroups:
    """Positions grouped by context in ascending order. A group's id is its first slot."""

    def __init__(self, keys: np.ndarray):
        self.at_slot = np.argsort(keys)
        self.of = np.empty_like(self.at_slot)
        self._slot, self._end = np.empty_like(self.of), np.empty_like(self.of)
        self._place(self.at_slot, np.arange(len(keys)), keys[self.at_slot])

    def _place(
        self, positions: np.ndarray, slots: np.ndarray, keys: np.ndarray
    ) -> None:
        starts, sizes = find_segments(keys)
        group_ids = slots[starts]
        self.of[positions], self._slot[positions] = group_ids.repeat(sizes), slots
        self._end[group_ids] = group_ids + sizes

    def lift(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Move positions to the end of their groups and split them into one new group per rank."""
        keys = self.of[positions] << 32 | ranks
        sort_idx = np.argsort(keys)
        keys = keys[sort_idx]
        positions = positions[sort_idx]
        starts, moved_counts = find_segments(keys >> 32)
        old_groups = keys[starts] >> 32
        self._end[old_groups] = new_ends = self._end[old_groups] - moved_counts
        new_ends, slots = new_ends.repeat(moved_counts), concat_ranges(
            new_ends, moved_counts
        )

        freed_slots = self._slot[positions]
        occupants = self.at_slot[slots]
        self._place(positions, slots, keys)
        freed_slots = freed_slots[freed_slots < new_ends]
        displaced = occupants[self.of[occupants] < new_ends]
        self.at_slot[freed_slots], self._slot[displaced] = displaced, freed_slots
        self.at_slot[slots] = positions


def lyndon_array(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute the Lyndon array of each sequence delimited by `bounds`.

    Each sequence must start with a 0 sentinel and contain no other 0.

    All sequences are processed in lockstep. Each iteration handles several of a sequence's highest
    groups, down to the first one adjacent to a higher group, since they are independent up to that
    point. A sequence of `n` randomly ordered symbols therefore takes `O(sqrt(n))` iterations.
    """
    sequence_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    groups = _ContextGroups(sequence_ids << 32 | symbols)
    lengths = np.ones(len(symbols), np.int64)
    prev = np.arange(-1, len(symbols))
    lower, upper = bounds[:-1] + 1, bounds[1:]
    while (active := upper > lower).any():
        lower, upper = lower[active], upper[active]
        lookahead = np.sqrt(upper - lower).astype(np.int64)
        window_start = np.minimum(
            groups.of[groups.at_slot[upper - 1]], upper - lookahead
        )
        sizes = upper - window_start
        members = np.sort(groups.at_slot[concat_ranges(window_start, sizes)])
        offsets = bounds_from_sizes(sizes)[:-1]

        group_ids = groups.of[members]
        prev_group_ids = groups.of[prev[members]]
        conflict_bounds = (np.minimum(group_ids, prev_group_ids) + 1) * (
            group_ids != prev_group_ids
        )
        min_ready_group = np.maximum(
            window_start, np.maximum.reduceat(conflict_bounds, offsets)
        )
        ready = (group_ids >= min_ready_group.repeat(sizes)).nonzero()[0]
        upper = upper - sizes_from_starts(ready.searchsorted(offsets), len(ready))

        # Append each run of equal contexts to the preceding context in one step.
        run_starts = (group_ids != prev_group_ids)[ready].nonzero()[0]
        run_lengths = sizes_from_starts(run_starts, len(ready))
        run_starts = ready[run_starts]
        run_positions = members[run_starts]
        parents = prev[run_positions]
        ends = run_positions + run_lengths * lengths[run_positions]
        lengths[parents], prev[ends] = ends - parents, parents
        # A group has one slot per member, so adding the run length keeps ranks in group order.
        groups.lift(parents, group_ids[run_starts] + run_lengths)
    return lengths
