"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language is modelled by a tree of byte contexts with next-byte counts. A text is assigned to
the language whose static tree encodes it in the fewest bits.

A *gram* is a context plus its next byte, packed into a big-endian integer with a leading 1 bit that
distinguishes the orders. Its context is therefore `gram >> 8`, and the empty context is 1.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.batches import (
    RUN_BYTES,
    ByteStrings,
    apply_arrow_udf,
    map_batches,
    release_memory,
    broadcast_object,
)
from gridcast.llm.columns import get_unused_column_names
from gridcast.llm.skew import skew_aware_lookup
from gridcast.workspace import materialise, scratch_scope, tidy

UNDETERMINED = "und"

CONTEXT_ORDER = 4

# Maximum number of counts or code lengths to broadcast. Affects performance only, not results.
MAX_GRAMS = 2_000_000

# Approximate number of grams per shard when loading distributed trees.
SHARD_GRAMS = 250_000

# Number of trailing context bytes used as the shard key.
_SHARD_BYTES = 2

# Gram counts are bucketed on a log scale, so finding the frequency cutoff collects only a few rows.
_LEVELS_PER_DOUBLING = 4

# The byte 0xFF never occurs in UTF-8, so it is safe to use as start-of-text padding.
_START_PADDING = b"\xff" * 7

_MODEL_SCHEMA = pa.schema(
    {"gram": "int64", "count": "int64", "order": "int64", "lang": "string"}
)


def _gram_suffix(grams, order: int):
    """Truncate each gram to its last byte and the `order` bytes before it."""
    marker = 1 << 8 * (order + 1)
    return grams & (marker - 1) | marker


def _find_key_indices(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in `sorted_keys`, or the sentinel index 0 if missing."""
    indices = np.searchsorted(sorted_keys, query_keys, side="right") - 1
    return np.where(sorted_keys[indices] == query_keys, indices, 0)


class ContextTree:
    """PPM model for one language, using escape method C with exclusion (Moffat, 1990).

    A context escapes to the next shorter context with a weight equal to its number of distinct next
    bytes. Those bytes are then excluded. The input must include all suffixes of every gram.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        self.order = order
        sort_idx = np.argsort(grams)
        self._grams = np.append(0, grams[sort_idx])
        self._counts = np.append(0, counts[sort_idx])
        self._contexts, context_idx = np.unique(self._grams >> 8, return_inverse=True)
        self._totals = np.bincount(context_idx, self._counts)
        self._distinct = np.bincount(context_idx, self._counts > 0)
        suffixes = np.zeros_like(self._grams)
        for length in range(1, order + 1):
            order_mask = self._grams >> 8 * (length + 1) == 1
            suffixes[order_mask] = _gram_suffix(self._grams[order_mask], length - 1)
        self._ruled_out = np.bincount(
            context_idx, self._counts[_find_key_indices(self._grams, suffixes)]
        )

    def statistics(self) -> dict[str, np.ndarray]:
        """Return the `gram`, `count` and `order` columns needed to rebuild this tree."""
        grams, counts = self._grams[1:], self._counts[1:]
        return {
            "gram": grams,
            "count": counts,
            "order": np.full(len(grams), self.order),
        }

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the exact code length in bits of each gram's last byte given its context."""
        probability = np.ones(len(grams))
        pending = np.arange(len(grams))
        excluded_counts = np.zeros(len(grams))
        for order in range(self.order, -1, -1):
            suffixes = _gram_suffix(grams[pending], order)
            context_idx = _find_key_indices(self._contexts, suffixes >> 8)
            count = self._counts[_find_key_indices(self._grams, suffixes)]
            escape = self._distinct[context_idx]
            seen = context_idx > 0
            total_weight = self._totals[context_idx] - excluded_counts + escape
            probability[pending[seen]] *= (
                np.where(count > 0, count, escape)[seen] / total_weight[seen]
            )
            pending = pending[count == 0]
            excluded_counts = self._ruled_out[context_idx[count == 0]]
        probability[pending] /= (
            256 - self._distinct[_find_key_indices(self._contexts, np.array(1))]
        )
        return -np.log2(probability)


LanguageModels = Mapping[str, ContextTree]


def _build_context_trees(grams: pa.Table, order: int) -> LanguageModels:
    models = {}
    for language in sorted(grams["lang"].unique().to_pylist()):
        lang_grams = grams.filter(pc.equal(grams["lang"], language))
        models[language] = ContextTree(
            lang_grams["gram"].to_numpy(), lang_grams["count"].to_numpy(), order
        )
        release_memory()
    return models


def _to_list_array(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, rows.ravel())


class DistributedContextTrees(LanguageModels):
    """Unpruned trees too large to broadcast, stored as a DataFrame of `lang`, `gram` and `count`.

    Scoring and saving stay distributed. Only indexing by language collects a tree to the driver.
    """

    def __init__(
        self, grams: DataFrame, sizes: Mapping[str, int], order: int, max_grams: int
    ):
        self.grams = grams.select("lang", "gram", "count")
        self.order = order
        self._sizes, self._max_grams = sizes, max_grams

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._sizes))

    def __len__(self) -> int:
        return len(self._sizes)

    def __contains__(self, language: object) -> bool:
        return language in self._sizes

    def __getitem__(self, language: str) -> ContextTree:
        lang_grams_df = self.grams.filter(F.col("lang") == language)
        return _build_context_trees(lang_grams_df.toArrow(), self.order)[language]

    def bits(self, query_df: DataFrame) -> DataFrame:
        """Return each queried highest-order `gram` with its `bits` per language, in name order.

        The shortest contexts are replicated to every shard, so a gram's shard has all its contexts.
        """
        order = self.order
        query_df = materialise(query_df.select("gram"))

        def score_shard(query_table: pa.Table, model_table: pa.Table) -> pa.Table:
            grams = np.sort(query_table["gram"].to_numpy())
            bits = [
                tree.bits(grams)
                for tree in _build_context_trees(model_table, order).values()
            ]
            return pa.table(
                {"gram": grams, "bits": _to_list_array(np.column_stack(bits))}
            )

        num_shards = math.ceil(
            (sum(self._sizes.values()) + query_df.count()) / SHARD_GRAMS
        )
        shard_id = F.pmod(
            F.hash(F.shiftright("gram", 8) % (1 << 8 * _SHARD_BYTES)), F.lit(num_shards)
        )
        is_short = F.col("gram") < 1 << 8 * (_SHARD_BYTES + 1)
        target_shards = F.when(
            is_short, F.sequence(F.lit(0), F.lit(num_shards - 1))
        ).otherwise(F.array(shard_id))
        return (
            query_df.withColumn("shard", shard_id)
            .groupBy("shard")
            .cogroup(
                self.grams.withColumn("shard", F.explode(target_shards)).groupBy(
                    "shard"
                )
            )
            .applyInArrow(score_shard, "gram long, bits array<double>")
        )

    def head(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the most frequent highest-order grams, sorted, and their code lengths.

        The code lengths have shape (languages, grams). The first gram is a zero-bit sentinel.
        """
        highest_order_df = self.grams.filter(F.col("gram") >= 1 << 8 * (self.order + 1))
        totals_df = highest_order_df.groupBy("gram").agg(F.sum("count").alias("count"))
        bucket = F.floor(_LEVELS_PER_DOUBLING * F.log2("count"))
        capacity = self._max_grams // len(self)
        selected_buckets = []
        for bucket_id, size in sorted(
            totals_df.groupBy(bucket).count().collect(), reverse=True
        ):
            if (capacity := capacity - size) >= 0:
                selected_buckets.append(bucket_id)
        head_table = (
            self.bits(totals_df.filter(bucket.isin(selected_buckets)))
            .toArrow()
            .sort_by("gram")
        )
        bits = pc.list_flatten(head_table["bits"]).to_numpy().reshape(-1, len(self))
        return np.append(0, head_table["gram"].to_numpy()), np.pad(
            bits.T, ((0, 0), (1, 0))
        )


def _build_language_models(
    grams_df: DataFrame, order: int, max_grams: int
) -> LanguageModels:
    sizes = dict(grams_df.groupBy("lang").count().collect())
    if sum(sizes.values()) > max_grams:
        return DistributedContextTrees(grams_df, sizes, order, max_grams)
    return _build_context_trees(grams_df.toArrow(), order)


def save_language_models(
    spark: SparkSession, models: LanguageModels, folder: str
) -> None:
    """Write the trees to a new folder so that later batches can be scored with the same models."""
    if isinstance(models, DistributedContextTrees):
        order = F.lit(models.order).cast("long")
        models.grams.withColumn("order", order).select(
            _MODEL_SCHEMA.names
        ).write.parquet(folder)
        return
    tables = [_MODEL_SCHEMA.empty_table()]
    for language, tree in models.items():
        grams = pa.table(tree.statistics())
        tables.append(grams.append_column("lang", pa.repeat(language, grams.num_rows)))
    spark.createDataFrame(pa.concat_tables(tables).combine_chunks()).write.parquet(
        folder
    )


def load_language_models(
    spark: SparkSession, folder: str, max_grams: int = MAX_GRAMS
) -> LanguageModels:
    """Load saved trees. Above `max_grams` grams in total, they are read lazily from `folder`."""
    grams_df = spark.read.parquet(folder)
    return _build_language_models(
        grams_df, grams_df.agg(F.max("order")).first()[0], max_grams
    )


def _pad_text(text: str) -> Column:
    return F.concat(
        F.lit(_START_PADDING), F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    )


def _iter_gram_windows(
    data: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window's start offset and the grams ending at each of its bytes."""
    for start in range(len(_START_PADDING), len(data), RUN_BYTES):
        window = data[start - len(_START_PADDING) : start + RUN_BYTES]
        int64_view = np.ndarray(
            len(window) - len(_START_PADDING), ">i8", window, strides=(1,)
        )
        yield start, _gram_suffix(int64_view, order)


def _is_text_gram(grams: np.ndarray) -> np.ndarray:
    return grams & 0xFF != _START_PADDING[0]


def count_grams(docs: DataFrame, order: int, text: str, lang: str) -> DataFrame:
    """Count grams of every order in the labelled texts, returning `lang`, `gram` and `count`."""

    def count_highest_order_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = ByteStrings.of(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                for _, window in _iter_gram_windows(texts.data, order):
                    grams, counts = np.unique(window, return_counts=True)
                    columns = {
                        "lang": pa.repeat(language, len(grams)),
                        "gram": grams,
                        "n": counts,
                    }
                    yield pa.record_batch(columns).filter(_is_text_gram(grams))

    markers = [1 << 8 * length for length in range(1, order + 2)]
    suffixes = F.array(*(F.col("gram") % marker + marker for marker in markers))
    texts_df = docs.select(
        F.col(lang).cast("string").alias("lang"), _pad_text(text).alias("text")
    )
    return (
        map_batches(
            count_highest_order_grams,
            texts_df.dropna(),
            "lang string, gram long, n long",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("gram", F.explode(suffixes))
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("count"))
    )


def fit_language_models(
    docs: DataFrame,
    order: int = CONTEXT_ORDER,
    max_grams: int = MAX_GRAMS,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModels:
    """Fit one static tree per language from the full texts, with contexts of up to `order` bytes.

    Rows with a null language or no text are ignored; duplicate rows are counted each time.
    No grams are pruned. If the trees exceed `max_grams` in total, they stay in a scratch table,
    which is deleted when the enclosing `scratch_scope` exits or Spark shuts down.
    """
    if not 0 <= order < len(_START_PADDING):
        raise ValueError(f"The order must be from 0 to {len(_START_PADDING) - 1}")
    with scratch_scope() as retain:
        models = _build_language_models(
            materialise(count_grams(docs, order, text, lang)), order, max_grams
        )
        if isinstance(models, DistributedContextTrees):
            retain(models.grams)
    return models


def _iter_encoded_windows(batch: pa.Array, order: int) -> Iterator[tuple]:
    """Yield each window's text slice, text offsets, distinct grams and per-byte gram indices."""
    data, bounds = ByteStrings.of(batch)
    for start, window in _iter_gram_windows(data, order):
        first = np.searchsorted(bounds, start, side="right") - 1
        last = np.searchsorted(bounds, start + len(window))
        text_offsets = np.maximum(bounds[first:last] - start, 0)
        encoded = pa.array(window).dictionary_encode()
        grams = encoded.dictionary.to_numpy()
        gram_idx = encoded.indices.to_numpy().astype(np.intp)
        yield slice(first, last), text_offsets, grams, gram_idx


def _compute_code_lengths(trees: list[ContextTree], batch: pa.Array) -> pa.Array:
    """Return each text's code length in bits under each tree."""
    lengths = np.zeros((len(batch), len(trees)))
    order = max(tree.order for tree in trees)
    for text_slice, text_offsets, grams, gram_idx in _iter_encoded_windows(
        batch, order
    ):
        sort_idx = np.argsort(grams)
        sort_idx = sort_idx[_is_text_gram(grams[sort_idx])]
        bits = np.zeros(len(grams))
        for lang_idx, tree in enumerate(trees):
            bits[sort_idx] = tree.bits(grams[sort_idx])
            lengths[text_slice, lang_idx] += np.add.reduceat(
                bits[gram_idx], text_offsets
            )
    return _to_list_array(lengths)


def _compute_head_code_lengths(
    head_grams: np.ndarray, head_bits: np.ndarray, order: int, batch: pa.Array
) -> pa.Array:
    """Return each text's total `bits` for grams in `head_grams`, and its other grams as `rest`.

    `rest` has one entry per distinct `gram` per window, with its occurrence count in `times`.
    """
    lengths = np.zeros((len(batch), len(head_bits)))
    tail_sizes = np.zeros(len(batch), np.int64)
    tail = [np.zeros((2, 0), np.int64)]
    for text_slice, text_offsets, grams, gram_idx in _iter_encoded_windows(
        batch, order
    ):
        sort_idx = np.argsort(grams)
        head_idx = np.empty(len(grams), np.intp)
        head_idx[sort_idx] = _find_key_indices(head_grams, grams[sort_idx])
        for lang_idx, bits in enumerate(head_bits):
            lengths[text_slice, lang_idx] += np.add.reduceat(
                bits[head_idx][gram_idx], text_offsets
            )
        tail_positions = np.flatnonzero(
            ((head_idx == 0) & _is_text_gram(grams))[gram_idx]
        )
        text_idx = np.searchsorted(text_offsets, tail_positions, side="right") - 1
        pairs, counts = np.unique(
            text_idx * len(grams) + gram_idx[tail_positions], return_counts=True
        )
        tail.append([grams[pairs % len(grams)], counts])
        tail_sizes[text_slice] += np.bincount(
            pairs // len(grams), minlength=len(text_offsets)
        )
    gram_counts = pa.StructArray.from_arrays(
        list(np.concatenate(tail, axis=1)), ["gram", "times"]
    )
    tail = pa.ListArray.from_arrays(np.append(0, tail_sizes.cumsum()), gram_counts)
    return pa.StructArray.from_arrays([_to_list_array(lengths), tail], ["bits", "rest"])


def _hash_text(text: str) -> Column:
    return F.unhex(F.sha2(_pad_text(text), 256))


def _compute_distributed_code_lengths(
    docs: DataFrame, trees: DistributedContextTrees, text: str
) -> DataFrame:
    """Build a `skew_aware_lookup` table from each text digest to its code length under each tree.

    Code lengths are broadcast for the most frequent grams (the head) and joined for the long tail.
    """
    head_broadcast = broadcast_object(docs.sparkSession, trees.head())
    order = trees.order
    head_lengths = apply_arrow_udf(
        lambda batch: _compute_head_code_lengths(*head_broadcast.value, order, batch),
        _pad_text(text),
        "struct<bits: array<double>, rest: array<struct<gram: long, times: long>>>",
    )
    distinct_texts_df = materialise(
        docs.select(_hash_text(text).alias("key"), head_lengths.alias("measured"))
        .groupBy("key")
        .agg(F.count("*").alias("weight"), F.first("measured").alias("measured"))
        .select(
            "key", "weight", "measured.*", F.monotonically_increasing_id().alias("slot")
        )
    )
    tail_df = distinct_texts_df.select("slot", F.inline("rest"))
    query_df = materialise(tail_df.groupBy("gram").agg(F.count("*").alias("weight")))
    gram_bits_df = materialise(
        query_df.join(trees.bits(query_df), "gram").toDF("key", "weight", "value")
    )
    tail_bits = F.array(
        *(F.sum(F.col("times") * F.col("each")[i]) for i in range(len(trees)))
    )
    tail_bits_df = (
        skew_aware_lookup(tail_df, F.col("gram"), gram_bits_df, "each", F.col("slot"))
        .groupBy("slot")
        .agg(tail_bits.alias("more"))
    )
    total_bits = F.coalesce(F.zip_with("bits", "more", lambda x, y: x + y), "bits")
    joined_df = distinct_texts_df.join(tail_bits_df, "slot", "left")
    return materialise(joined_df.select("key", "weight", total_bits.alias("value")))


@tidy
def identify_language(
    docs: DataFrame,
    models: LanguageModels,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add `lang_pred`, `score`, `bits_per_byte` and `accepted`, based only on each row's full text.

    `score` is the predicted language's posterior under a uniform prior; ties go to the first
    language by name. A text is accepted if it scores at least `min_score` and encodes in at most
    `max_bits_per_byte`, a limit that text in an unknown script exceeds. Null texts and texts with
    no letters are labelled `und`, score 0 and are rejected. If `models` is empty, every text is
    `und`, and those containing a letter are accepted, as there is no evidence to reject them.

    Duplicate rows get the same score. Existing columns with the output names are overwritten.
    `doc_id` is optional and is only used to spread duplicate texts across tasks.
    """
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    if not models:
        return docs.withColumns(
            {
                "lang_pred": F.lit(UNDETERMINED),
                "score": F.lit(0.0),
                "bits_per_byte": F.lit(None).cast("double"),
                "accepted": has_letter,
            }
        )
    languages = sorted(models)
    temp_cols = get_unused_column_names(docs, "digest", "lengths", "has_letter", "size")
    digest_col, lengths_col, has_letter_col, size_col = temp_cols
    # Compute these before any join, so the text is not shuffled if the caller drops it.
    features_df = docs.withColumns(
        {has_letter_col: has_letter, size_col: F.octet_length(text)}
    )
    if isinstance(models, DistributedContextTrees):
        code_lengths_df = _compute_distributed_code_lengths(docs, models, text)
        salt = F.col(doc_id if doc_id in docs.columns else digest_col)
        hashed_df = features_df.withColumn(digest_col, _hash_text(text))
        features_df = skew_aware_lookup(
            hashed_df, F.col(digest_col), code_lengths_df, lengths_col, salt
        )
    else:
        trees = broadcast_object(
            docs.sparkSession, [models[language] for language in languages]
        )
        bits = apply_arrow_udf(
            lambda batch: _compute_code_lengths(trees.value, batch),
            _pad_text(text),
            "array<double>",
        )
        features_df = features_df.withColumn(lengths_col, bits)
    has_letter = F.col(has_letter_col)
    min_bits = F.array_min(lengths_col)
    language = F.element_at(
        F.lit(languages), F.array_position(lengths_col, min_bits).cast("int")
    )
    normaliser = F.aggregate(
        lengths_col, F.lit(0.0), lambda acc, bits: acc + F.pow(2.0, min_bits - bits)
    )
    bits_per_byte = F.when(has_letter, min_bits / F.col(size_col))
    return features_df.withColumns(
        {
            "lang_pred": F.when(has_letter, language).otherwise(UNDETERMINED),
            "score": F.when(has_letter, 1 / normaliser).otherwise(0.0),
            "bits_per_byte": bits_per_byte,
            "accepted": has_letter
            & (1 / normaliser >= min_score)
            & (bits_per_byte <= max_bits_per_byte),
        }
    ).drop(*temp_cols)


@tidy
def drop_unknown_languages(
    docs: DataFrame,
    models: LanguageModels,
    text: str = "text",
    doc_id: str = "doc_id",
    **limits,
) -> DataFrame:
    """Return the rows that `identify_language` accepts under `limits`, with columns unchanged.

    With distributed trees, the input is anti-joined against only the ids and digests of rejected
    rows, so the texts are shuffled only if those keys are too many to broadcast.
    """
    nested_df = docs.select(doc_id, text, F.struct("*")).toDF("doc_id", "text", "row")
    if not isinstance(models, DistributedContextTrees):
        return (
            identify_language(nested_df, models, **limits)
            .filter("accepted")
            .select("row.*")
        )
    scored_df = identify_language(
        nested_df.withColumn("row", _hash_text("text")), models, **limits
    )
    rejected_df = (
        scored_df.filter("NOT accepted").select("doc_id", "row").toDF("owner", "digest")
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("owner")) & (
        _hash_text("text") == F.col("digest")
    )
    return nested_df.join(
        materialise(rejected_df.distinct()), join_condition, "left_anti"
    ).select("row.*")
