"""Build suffix arrays and longest common prefix (LCP) arrays by external-memory induced sorting.

Based on Nong, Zhang and Chan (2009), and Bingmann, Fischer and Osipov, "Inducing suffix and LCP
arrays in external memory" (2013). A suffix is *L-type* if it is greater than its successor in the
text, and *S-type* otherwise. A leftmost S-type (*LMS*) suffix is smaller than both of its
neighbours. Once the LMS suffixes are sorted, two passes through a priority queue sort the rest:
each popped suffix pushes the one that starts a symbol earlier. The ascending pass induces the
L-type suffixes and the descending pass the S-type ones. The same two passes, seeded with unsorted
LMS suffixes, name the LMS substrings. These names form a reduced text at most half as long, and
recursively sorting its suffixes gives the order of the LMS suffixes.

Tuples are processed in batches, and only the queues and memory-mapped texts grow with the input.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from gridcast.llm.segments import find_segments, stable_argsort
from gridcast.llm.spill import Columns, Spill, SpillQueue

_MAX_SCANNED_RANGES = 256


class Suffixes(NamedTuple):
    """Sorted suffixes: start `position`, first `symbol` and LCP with the previous (`common`)."""

    position: np.ndarray
    symbol: np.ndarray
    common: np.ndarray

    @classmethod
    def joined(cls, batches: Iterable[Columns]) -> "Suffixes":
        return cls(*map(np.concatenate, zip(*batches)))

    def take(self, indices: np.ndarray) -> "Suffixes":
        return Suffixes(*(column[indices] for column in self))


class _PagedText:
    """A text whose alphabet is range-partitioned into *pages*, which serve as queue priorities.

    Each symbol in `pivots` gets its own odd-numbered page. The caller must choose the pivots so
    that each page in between holds at most one batch of suffixes.
    """

    def __init__(self, symbols: np.ndarray, pivots: Iterable[int], alphabet_size: int):
        self.symbols = symbols
        pivots = np.unique(np.fromiter(pivots, np.int64))
        self.edges = np.concatenate(
            [[0], np.column_stack([pivots, pivots + 1]).ravel(), [alphabet_size]]
        )
        self.index_type = np.int32 if len(symbols) < 2**30 else np.int64
        self._byte_pages = np.searchsorted(self.edges[1:], np.arange(256), "right")

    def page_of(self, symbols: np.ndarray) -> np.ndarray:
        if symbols.itemsize == 1:
            return self._byte_pages.take(symbols)
        return np.searchsorted(self.edges[1:], symbols, "right")

    def common(
        self, left: np.ndarray, right: np.ndarray, known_lcp: np.ndarray, depth: int
    ):
        """Return the LCP of each pair of suffixes, extending `known_lcp` up to `depth`."""
        limit = np.minimum(depth, len(self.symbols) - np.maximum(left, right))
        lcp = np.minimum(known_lcp, limit)
        active = np.flatnonzero(lcp < limit)
        while len(active):
            offset = lcp[active]
            active = active[
                self.symbols[left[active] + offset]
                == self.symbols[right[active] + offset]
            ]
            lcp[active] += 1
            active = active[lcp[active] < limit[active]]
        return lcp

    def valleys(self, batch_size: int) -> Iterator[np.ndarray]:
        """Yield batches of LMS positions, where the symbol decreases and next changes upwards."""
        run_starts = np.zeros(1, np.int64)
        is_descent = np.zeros(1, bool)
        for start in range(0, len(self.symbols), batch_size):
            symbols = self.symbols[start : start + batch_size + 1]
            change_indices = np.flatnonzero(symbols[1:] != symbols[:-1])
            run_starts = np.append(run_starts[-1], start + 1 + change_indices)
            is_descent = np.append(
                is_descent[-1], (symbols[1:] < symbols[:-1])[change_indices]
            )
            yield run_starts[:-1][is_descent[:-1] & ~is_descent[1:]].astype(
                self.index_type
            )


def _range_minimum(
    values: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return each inclusive range's minimum, by scanning if there are few, else by sparse table."""
    if len(lows) <= _MAX_SCANNED_RANGES:
        edges = np.full(2 * len(lows) + 1, len(values) - 1)
        edges[:-1:2], edges[1::2] = lows, highs
        return np.minimum(np.minimum.reduceat(values, edges)[:-1:2], values[highs])
    start = lows.min()
    values = values[start : highs.max() + 1]
    levels = np.frexp(highs - lows + 1)[1] - 1
    table = np.empty((levels.max() + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(len(table) - 1):
        half = 1 << level
        np.minimum(
            table[level, :-half], table[level, half:], out=table[level + 1, :-half]
        )
    row_offsets = levels * np.int64(len(values)) - start
    table = table.ravel()
    return np.minimum(
        table[row_offsets + lows], table[row_offsets + highs + 1 - (1 << levels)]
    )


def _realign_reversed_lcp(reversed_batches: Iterable[Columns]) -> Iterator[Suffixes]:
    """Shift the LCPs of suffixes read in reverse so that each refers to the new previous suffix."""
    carry = 0
    for position, symbol, lcp in reversed_batches:
        shifted = np.empty_like(lcp)
        shifted[0], shifted[1:], carry = carry, lcp[:-1], lcp[-1]
        yield Suffixes(position, symbol, shifted)


class _InductionPass:
    """One pass over the alphabet that merges sorted seeds with the suffixes they induce.

    Each queued tuple stores the LCP of its successor and the successor of the previous tuple in
    the page. With a `depth` of 0, `common` only flags whether two suffixes are equal up to their
    next LMS positions.
    """

    def __init__(self, text: _PagedText, spill: Spill, ascending: bool, depth: int):
        self._text = text
        self._rising = ascending
        self._depth = depth
        self._queue = SpillQueue(spill)
        self._least_since_push = np.zeros(
            len(text.edges) - 1, np.min_scalar_type(depth + 1)
        )

    def run(self, seeds: SpillQueue) -> Iterator[tuple[int, Suffixes, np.ndarray]]:
        """Yield sorted (page, suffixes, seed mask) batches, reading `seeds` in reverse."""
        text = self._text
        pages = range(len(self._least_since_push))
        if self._rising:
            last_position = np.array([len(text.symbols) - 1], text.index_type)
            last_suffix = Suffixes(
                last_position, text.symbols[last_position], self._least_since_push[:1]
            )
            self._queue.push_each(text.page_of(last_suffix.symbol), last_suffix)
        for page in pages if self._rising else reversed(pages):
            queued = self._queue.pop(page)
            page_seeds = _realign_reversed_lcp(seeds.pop(page, backwards=True))
            if page % 2:
                batches = self._one_symbol(queued, page_seeds)
            else:
                batches = self._many_symbols(page, list(queued), list(page_seeds))
            for suffixes, is_seed in batches:
                self._push_predecessors(page, suffixes, is_seed)
                yield page, suffixes, is_seed

    def _one_more(self, lcp: np.ndarray) -> np.ndarray:
        return np.minimum(lcp + 1, self._depth) if self._depth else lcp.copy()

    def _induced(
        self, suffixes: Suffixes, is_seed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of suffixes whose predecessor this pass induces, and its symbol."""
        prev_symbols = self._text.symbols.take(suffixes.position - 1, mode="clip")
        is_inducer = (
            prev_symbols > suffixes.symbol
            if self._rising
            else prev_symbols < suffixes.symbol
        )
        is_inducer |= (prev_symbols == suffixes.symbol) & ~is_seed
        sources = np.flatnonzero(is_inducer & (suffixes.position > 0))
        return sources, prev_symbols[sources]

    def _push_predecessors(
        self, page: int, suffixes: Suffixes, is_seed: np.ndarray
    ) -> None:
        sources, symbols = self._induced(suffixes, is_seed)
        pages = self._text.page_of(symbols)
        order = stable_argsort(pages)
        sources = sources[order]
        symbols = symbols[order]
        pages = pages[order]
        starts, sizes = find_segments(pages)
        range_starts = np.roll(sources, 1) + 1
        range_starts[starts] = 0

        min_lcp = self._least_since_push
        pages = pages[starts]
        popped_lcp = np.append(suffixes.common, min_lcp.dtype.type(self._depth + 1))
        lcp = _range_minimum(popped_lcp, range_starts, sources)
        lcp[starts] = np.minimum(lcp[starts], min_lcp[pages])
        min_lcp_to_end = np.minimum.accumulate(popped_lcp[::-1])[::-1]
        np.minimum(min_lcp, min_lcp_to_end[0], out=min_lcp)
        min_lcp[pages] = min_lcp_to_end[sources[starts + sizes - 1] + 1]

        induced = (suffixes.position[sources] - 1, symbols, lcp)
        for target_page, start, end in zip(pages.tolist(), starts, starts + sizes):
            # A multi-symbol page already includes the suffixes it induces within itself.
            if target_page != page or page % 2:
                self._queue.push(
                    target_page, tuple(column[start:end].copy() for column in induced)
                )

    def _one_symbol(
        self, queued: Iterator[Columns], seeds: Iterator[Suffixes]
    ) -> Iterator[tuple]:
        """Stream a single-symbol page of any size, whose queue is already sorted."""
        last_position = None
        for position, symbol, lcp in queued:
            lcp = self._one_more(lcp)
            if last_position is None:
                lcp[0] = 0
            last_position = position[-1:]
            yield Suffixes(position, symbol, lcp), np.zeros(len(lcp), bool)
        for batch in seeds:
            if last_position is not None:
                batch.common[:1] = self._text.common(
                    last_position, batch.position[:1], 0, self._depth
                )
                last_position = None
            yield batch, np.ones(len(batch.common), bool)

    def _whole_page(self, page: int, initial: Suffixes, is_seed: np.ndarray) -> tuple:
        """Return a page's initial suffixes, followed by all those they induce within the page.

        Also returns, for each induced suffix, the index of its inducer and the run length of its
        first symbol. Both are zero for the initial suffixes.
        """
        low, high = self._text.edges[page : page + 2].tolist()
        zeros = np.zeros(len(is_seed), np.int64)
        offset = 0
        frontiers = [initial]
        inducers = [zeros]
        run_lengths = [zeros]
        while len(is_seed):
            frontier = frontiers[-1]
            sources, symbols = self._induced(frontier, is_seed)
            in_page = np.flatnonzero((symbols >= low) & (symbols < high))
            sources = sources[in_page]
            symbols = symbols[in_page]
            frontiers.append(
                Suffixes(
                    frontier.position[sources] - 1,
                    symbols,
                    frontier.common[sources] * 0,
                )
            )
            inducers.append(offset + sources)
            extends_run = symbols == frontier.symbol[sources]
            run_lengths.append(
                1 + np.maximum(run_lengths[-1][sources], 1) * extends_run
            )
            is_seed, offset = np.zeros(len(sources), bool), offset + len(is_seed)
        return (
            Suffixes.joined(frontiers),
            np.concatenate(inducers),
            np.concatenate(run_lengths),
        )

    def _many_symbols(self, page: int, queued: list, seeds: list) -> Iterator[tuple]:
        """Sort a multi-symbol page, which fits in one batch, in memory.

        Each symbol's *bucket* holds the queued suffixes first, then those induced within the page
        ordered by run length, and finally the seeds.
        """
        if not queued and not seeds:
            return
        sizes = [sum(len(batch[0]) for batch in batches) for batches in (queued, seeds)]
        initial = Suffixes.joined(queued + seeds)
        members, inducers, run_lengths = self._whole_page(
            page, initial, np.repeat([False, True], sizes)
        )
        ranks = run_lengths.copy()
        seed_rank = run_lengths.max() + 1
        ranks[sizes[0] : sum(sizes)] = seed_rank
        edge = self._text.edges[page if self._rising else page + 1]
        sort_keys = np.abs(members.symbol - edge) * (seed_rank + 1) + ranks
        order = stable_argsort(sort_keys)
        ranks = ranks[order]
        symbol = members.symbol[order]
        lcp = members.common[order]
        bucket_starts, bucket_sizes = find_segments(symbol)

        is_seed = ranks == seed_rank
        same_bucket = symbol[1:] == symbol[:-1]
        queued_slots = 1 + np.flatnonzero(same_bucket & (ranks[1:] == 0))
        lcp[queued_slots] = _range_minimum(
            members.common, order[queued_slots - 1] + 1, order[queued_slots]
        )
        lcp = np.where(is_seed, lcp, self._one_more(lcp))
        pending_slots = np.flatnonzero((ranks > 0) & ~is_seed)
        lcp[pending_slots] = np.minimum(
            np.maximum(ranks[pending_slots] - 1, 1), self._depth
        )
        # The LCP of an induced suffix and a seed is at most the run length of their first symbol.
        seed_starts = 1 + np.flatnonzero(same_bucket & is_seed[1:] & ~is_seed[:-1])
        seed_positions = members.position[order[seed_starts]]
        max_lcp = np.minimum(np.maximum(ranks[seed_starts - 1], 1), self._depth)
        lcp[seed_starts] = np.minimum(
            max_lcp,
            1 + self._text.common(seed_positions, seed_positions + 1, 0, self._depth),
        )
        lcp[bucket_starts] = 0

        self._settle(
            pending_slots,
            order,
            lcp,
            sort_keys,
            inducers,
            bucket_starts.repeat(bucket_sizes),
        )
        yield Suffixes(members.position[order], symbol, lcp), is_seed

    def _settle(
        self, pending_slots, order, lcp, sort_keys, inducers, bucket_start
    ) -> None:
        """Order the suffixes in `pending_slots` by their inducers, within each sort key.

        A key's suffixes are ready once each of their inducers has no pending slot at or before it
        in its bucket. Updates `order` and `lcp` in place.
        """
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        while len(pending_slots):
            members = order[pending_slots]
            sources = inverse_order[inducers[members]]
            is_final = (
                pending_slots[pending_slots.searchsorted(bucket_start[sources])]
                > sources
            )
            starts, sizes = find_segments(sort_keys[members])
            is_ready = np.logical_and.reduceat(is_final, starts).repeat(sizes)
            ready_slots = pending_slots[is_ready]
            pending_slots = pending_slots[~is_ready]
            group = starts.repeat(sizes)[is_ready]
            sorted_indices = is_ready.nonzero()[0][
                np.argsort(group * len(order) + sources[is_ready])
            ]
            members = members[sorted_indices]
            sources = sources[sorted_indices]
            order[ready_slots], inverse_order[members] = members, ready_slots

            extends_lcp = (group[1:] == group[:-1]) & (
                sources[:-1] >= bucket_start[sources[1:]]
            )
            inducer_lcp = _range_minimum(
                lcp, sources[:-1][extends_lcp] + 1, sources[1:][extends_lcp]
            )
            lcp[ready_slots[1:][extends_lcp]] = self._one_more(inducer_lcp)


def _induce(
    text: _PagedText, lms_queue: SpillQueue, spill: Spill, depth: int
) -> Iterator[tuple]:
    """Yield batches of all suffixes in descending order, each with a mask of the L-type ones."""
    l_type_queue = SpillQueue(spill)
    for page, suffixes, is_seed in _InductionPass(text, spill, True, depth).run(
        lms_queue
    ):
        l_type_queue.push(page, suffixes.take(np.flatnonzero(~is_seed)))
    for _, suffixes, is_seed in _InductionPass(text, spill, False, depth).run(
        l_type_queue
    ):
        yield suffixes, is_seed


def _reduce_text(text: _PagedText, spill: Spill) -> tuple[_PagedText, np.ndarray]:
    """Return the reduced text of LMS substring names, and the LMS positions in the original."""
    lms_queue = SpillQueue(spill)
    name_queue = SpillQueue(spill)
    batch_size = spill.batch_tuples
    for position in text.valleys(batch_size):
        symbol = text.symbols[position]
        is_equal = np.ones(len(position), np.uint8)
        lms_queue.push_each(text.page_of(symbol), (position, symbol, is_equal))

    last_name, pivots, lms_count = len(text.symbols), [], 0
    for (position, symbol, is_equal), is_l_type in _induce(
        text, lms_queue, spill, depth=0
    ):
        names = last_name - np.cumsum(is_equal == 0, dtype=text.index_type)
        lms_indices = np.flatnonzero(~is_l_type & (position > 0))
        lms_indices = lms_indices[
            text.symbols[position[lms_indices] - 1] > symbol[lms_indices]
        ]
        name_queue.push_each(
            position[lms_indices] // (2 * batch_size),
            (position[lms_indices], names[lms_indices]),
        )
        pivots += names[lms_indices[-lms_count % batch_size :: batch_size]].tolist()
        last_name, lms_count = names[-1], lms_count + len(lms_indices)

    def iter_names_by_position() -> Iterator[np.ndarray]:
        for position, names in name_queue.drain():
            order = stable_argsort(position)
            yield np.column_stack([position[order], names[order]])

    lms_positions, names = (
        spill.array(iter_names_by_position(), text.index_type).reshape(-1, 2).T
    )
    names = spill.array(
        (
            names[start : start + batch_size]
            for start in range(0, lms_count, batch_size)
        ),
        names.dtype,
    )
    return _PagedText(names, pivots, len(text.symbols)), lms_positions


def _sort_suffixes(text: _PagedText, spill: Spill, depth: int) -> Iterator[Suffixes]:
    if not len(text.symbols):
        return
    reduced_text, lms_positions = _reduce_text(text, spill)
    sorted_lms_queue = SpillQueue(spill)
    prev_position = len(text.symbols)
    for lms_index, _, reduced_lcp in _sort_suffixes(reduced_text, spill, depth):
        position = lms_positions[lms_index]
        known_lcp = lms_positions[lms_index + reduced_lcp] - position
        lcp = text.common(
            np.append(prev_position, position[:-1]), position, known_lcp, depth
        )
        seeds = Suffixes(
            position, text.symbols[position], lcp.astype(reduced_lcp.dtype)
        )
        sorted_lms_queue.push_each(text.page_of(seeds.symbol), seeds)
        prev_position = position[-1]
    for suffixes, _ in _induce(text, sorted_lms_queue, spill, depth):
        yield suffixes


def iter_sorted_suffixes(
    data: np.ndarray, spill: Spill, depth: int
) -> Iterator[Suffixes]:
    """Yield batches of all suffixes of a byte array in descending lexicographic order.

    Suffixes are sorted in full; only their LCP values are capped at `depth`.
    """
    batch_size = spill.batch_tuples
    byte_counts = np.zeros(256, np.int64)
    for start in range(0, len(data), batch_size):
        byte_counts += np.bincount(data[start : start + batch_size], minlength=256)
    pivots = np.searchsorted(
        np.cumsum(byte_counts), np.arange(0, len(data), batch_size), "right"
    )
    return _sort_suffixes(_PagedText(data, pivots, 256), spill, depth)
