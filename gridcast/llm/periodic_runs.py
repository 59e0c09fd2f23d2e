"""Detect and collapse consecutive repetitions of a word sequence.

A *run* is a maximal periodic span of words: extending it either way would break its smallest
period. By the runs theorem (Bannai et al., 2017), under one of two opposite word orderings, some
period of every run is the longest Lyndon word at its position. Each position therefore yields one
candidate per ordering, and two longest common extension (LCE) queries give the candidate's extent.

Documents are processed within their partition, so no shuffle is needed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.batches import ByteStrings, apply_arrow_udf
from gridcast.llm.columns import with_struct_fields
from gridcast.llm.lyndon import lyndon_array
from gridcast.llm.segments import bounds_from_sizes, coverage_mask, find_segments

MIN_WORDS = 24
MIN_REPEATS = 3

# Texts are vectorised in chunks of this size to amortise the iterations the longest one needs.
_CHUNK_BYTES = 5 << 20

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"

# Sentinel id for a substring that occurs only once in its document and so never matches another.
_UNIQUE = -1


class _LongestCommonExtensions:
    """Exact LCE queries within sequences, using prefix doubling over substrings of length 2**k.

    A substring only gets an id if both its halves repeat, so few remain after the first levels.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray):
        self._levels: list[np.ndarray] = []
        positions = np.arange(len(symbols))
        keys = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) << 32 | symbols
        while len(positions):
            order = np.argsort(keys)
            starts, sizes = find_segments(keys[order])
            ids = np.full(len(symbols) + 1, _UNIQUE, np.int32)
            ids[positions[order]] = np.repeat(
                np.where(sizes > 1, starts, _UNIQUE), sizes
            )
            left_ids = ids[positions]
            right_ids = ids[positions + (1 << len(self._levels))]
            both_repeat = (left_ids != _UNIQUE) & (right_ids != _UNIQUE)
            positions = positions[both_repeat]
            keys = (left_ids.astype(np.int64) << 32 | right_ids)[both_repeat]
            self._levels.append(ids)

    def between(
        self, pos_a: np.ndarray, pos_b: np.ndarray, backwards: bool = False
    ) -> np.ndarray:
        """Count the matching symbols starting at two positions, or before them if `backwards`."""
        match_lengths = np.zeros_like(pos_a)
        for level, ids in reversed(list(enumerate(self._levels))):
            shift = -match_lengths - (1 << level) if backwards else match_lengths
            ids_a, ids_b = (
                ids.take(pos + shift, mode="clip") for pos in (pos_a, pos_b)
            )
            match_lengths += ((ids_a == ids_b) & (ids_a != _UNIQUE)) * (1 << level)
        return match_lengths


def _split_words(texts: ByteStrings) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace into a flat word array and each text's offsets into it."""
    is_word_byte = (texts.data != 0x20) & (texts.data - 0x09 > 4)
    follows_boundary = np.ones(len(is_word_byte) + 1, bool)
    np.logical_not(is_word_byte, out=follows_boundary[1:])
    follows_boundary[texts.bounds] = True
    is_word_start = follows_boundary[:-1] & is_word_byte
    word_bytes = texts.data[is_word_byte]
    words = ByteStrings(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    return words.to_arrow(), np.searchsorted(
        np.flatnonzero(is_word_start), texts.bounds
    )


def _runs(
    words: pa.Array, word_bounds: np.ndarray, min_words: int, min_repeats: int
) -> np.ndarray:
    """Return the start, length and period of each qualifying run, sorted by start and period.

    Starts are indices into the flat word array, not relative to each text.
    """
    encoded = words.dictionary_encode()
    # Every word ordering finds the same runs, but a random one needs the fewest iterations.
    ranks = np.random.default_rng(0).permutation(len(encoded.dictionary))[
        encoded.indices.to_numpy()
    ]
    orderings = [
        np.insert(ranking, word_bounds[:-1], 0)
        for ranking in (ranks + 1, len(words) - ranks)
    ]
    bounds = word_bounds + np.arange(len(word_bounds))
    symbols = np.append(orderings[0], 0)
    size = bounds[-1]

    periods = lyndon_array(
        np.concatenate(orderings), np.append(bounds, size + bounds[1:])
    )
    roots = np.tile(np.arange(size), 2)
    ends = roots + periods
    is_extendable = (symbols[roots] == symbols[ends]) | (
        symbols[roots - 1] == symbols[ends - 1]
    )
    candidates = np.flatnonzero(is_extendable & (symbols[roots] > 0))
    roots = roots[candidates]
    ends = ends[candidates]
    periods = periods[candidates]

    lce = _LongestCommonExtensions(orderings[0], bounds)
    backward_lce = lce.between(roots, ends, backwards=True)
    lengths = backward_lce + periods + lce.between(roots, ends)
    is_valid = (backward_lce < periods) & (
        lengths >= np.maximum(min_words, min_repeats * periods)
    )
    starts = (roots - backward_lce)[is_valid]
    starts -= np.searchsorted(bounds, starts)
    # Deduplicate: a run that reaches the end of its text has a Lyndon root under both orderings.
    return np.unique([starts, periods[is_valid], lengths[is_valid]], axis=1)[[0, 2, 1]]


def _collapse_chunk(texts: ByteStrings, min_words: int, min_repeats: int) -> pa.Array:
    words, bounds = _split_words(texts)
    starts, lengths, periods = _runs(words, bounds, min_words, min_repeats)
    run_bounds = np.searchsorted(starts, bounds)
    relative_starts = starts - np.repeat(bounds[:-1], np.diff(run_bounds))
    runs = pa.StructArray.from_arrays([relative_starts, lengths, periods], _RUN_FIELDS)

    keep_mask = ~coverage_mask(starts + periods, starts + lengths, len(words))
    retained_words = pa.LargeListArray.from_arrays(
        bounds_from_sizes(keep_mask)[bounds], words.filter(keep_mask)
    )
    collapsed = pc.binary_join(retained_words, pa.scalar(b" ", pa.large_binary()))
    return pa.StructArray.from_arrays(
        [
            pa.ListArray.from_arrays(run_bounds, runs),
            collapsed.cast(pa.binary()).view(pa.string()),
        ],
        ["runs", "collapsed"],
    )


def _collapse_batch(texts: pa.Array, **limits: int) -> pa.Array:
    chunks = ByteStrings.of(texts).runs(_CHUNK_BYTES)
    return pa.concat_arrays([_collapse_chunk(chunk, **limits) for chunk in chunks])


def collapse_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add the `runs` found in `text`, and a `collapsed` text with each reduced to its first period.

    Words are split on ASCII whitespace. A run must have at least `min_words` words and
    `min_repeats` periods. `runs` lists `start`, `length` and `period` in words, sorted by start and
    then period; runs may overlap and nest. `collapsed` drops every word that falls after the first
    period of a run and joins the rest with single spaces.

    Null, empty and blank texts have no runs and collapse to an empty string. Long texts are
    searched in full, using memory proportional to their length. Rows are processed independently,
    so duplicates are preserved and get identical results. The two output columns overwrite existing
    columns of the same name; all others pass through unchanged, including nulls. Empty input gives
    empty output.
    """
    if min_repeats < 2:
        raise ValueError("A run repeats its period at least twice")
    collapse_fn = partial(_collapse_batch, min_words=min_words, min_repeats=min_repeats)
    return with_struct_fields(
        docs, apply_arrow_udf(collapse_fn, F.col("text"), _RESULT_SCHEMA)
    )


def get_most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest length-to-period ratio, or null if there are no runs.

    Ratios are compared exactly by cross-multiplying, and ties go to the first run.
    """

    def select_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_repeats, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), select_more_repeated)
