"""Per-document text quality signals, computed with built-in Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.llm.columns import let

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_SYMBOL = r"[#*$%&|<>]"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _window_hashes(words: Column) -> Column:
    """Compute a 64-bit hash of each sliding window of words, doubling the width at each step."""

    def hash_pairs(parts: Column, width: int) -> Column:
        num_pairs = F.greatest(F.size(parts) - width, F.lit(0))
        halves = F.slice(parts, 1, num_pairs), F.slice(parts, width + 1, num_pairs)
        return F.zip_with(*halves, lambda left, right: F.xxhash64(left, right))

    hashes = words
    for level in range(WINDOW_WORDS.bit_length() - 1):
        hashes = let(hashes, lambda parts: hash_pairs(parts, 1 << level))
    return hashes


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by at least one window that occurs more than once."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            prev_window = F.get(sorted_windows, index - 1)
            next_window = F.get(sorted_windows, index + 1)
            return (window["hash"] == prev_window["hash"]) | (
                window["hash"] == next_window["hash"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(WINDOW_WORDS))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    indexed_windows = F.arrays_zip(windows, F.sequence(F.lit(1), F.size(windows)))
    sorted_windows = F.sort_array(
        indexed_windows.cast("array<struct<hash: long, start: int>>")
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(let(sorted_windows, find_duplicate_starts), count_covered_words)
    )


def compute_text_signals(text: Column) -> Column:
    """Return a struct of quality signals for the full text, all 0 if it is null or empty.

    The fields are `n_words`; `word_chars`, the number of code points in words; `n_symbols`;
    `n_dup_lines`, the number of non-blank lines that duplicate an earlier line; and
    `n_repeat_words`, the number of words covered by windows of `WINDOW_WORDS` words that occur more
    than once. The cost per text is O(n log n).
    """
    text = F.coalesce(text, F.lit(""))
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER)
    )

    def build_signals(words: Column) -> Column:
        signals = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": let(_window_hashes(words), _count_repeated_words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in signals.items())
        )

    return let(split_words(text), build_signals)


def fails_base_rules(n_words: Column, n_repeat_words: Column) -> Column:
    """Return whether a text is too short or too repetitive to pass the base quality filter."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)
