"""Jobs that run each corpus operator on a full table and return a compact, verifiable result.

`source` contains `documents.parquet`, `labels.parquet` and `embeddings.parquet`. Vocabulary files
are loaded from the `vocabularies` directory, which defaults to `TOKENIZER_DIR`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import bpe
from gridcast.llm.alignment import align_tokens, count_links, with_link_support
from gridcast.llm.columns import with_struct_fields
from gridcast.llm.embedding_dedup import near_duplicate_vectors
from gridcast.llm.language import fit_language_models, identify_language
from gridcast.llm.line_frequency import remove_frequent_lines
from gridcast.llm.packing import pack
from gridcast.llm.quality import fit_quality_model, score_quality
from gridcast.llm.simhash import find_near_duplicates
from gridcast.llm.suffix_dedup import remove_repeats
from gridcast.llm.surrogates import replace_entities
from gridcast.llm.text_signals import fails_base_rules, compute_text_signals
from gridcast.llm.token_files import read_token_files, write_token_files
from gridcast.llm.tokenizing import TextEncoder, load_encoder, vocabulary_path
from gridcast.llm.vocabularies import load_byte_level, load_sentencepiece
from gridcast.workspace import materialise, new_scratch_folder, tidy

# Spark config key for the surrogate secret. Spark redacts configs with "secret" in their name.
SURROGATE_SECRET_CONFIG_KEY = "spark.gridcast.surrogate.secret"

MIN_QUALITY = 0.5


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def load_packing_encoder(vocabularies: str | None = None) -> TextEncoder:
    return load_encoder(vocabulary_path("byte_bpe_50k.json", vocabularies), end_id=1)


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def predict_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` quarter from training."""
    docs = read_table(spark, source, "documents").withColumn(
        "held_out", _is_in_fold(2, 4)
    )
    predictions_df = identify_language(
        docs, fit_language_models(docs.filter(~F.col("held_out")))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def link_similar_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether it is kept."""
    return near_duplicate_vectors(read_table(spark, source, "embeddings"))


def pseudonymise_documents(spark: SparkSession, source: str) -> DataFrame:
    """Replace personal data with surrogates and return each text with its entity count."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    pseudonymised_df = replace_entities(
        docs, spark.conf.get(SURROGATE_SECRET_CONFIG_KEY, None)
    )
    return pseudonymised_df.select(
        "doc_id", "text", F.size("surrogates").cast("long").alias("n_entities")
    )


def export_token_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    vocabularies: str | None = None,
) -> DataFrame:
    """Write token files, read them back, and return each document's location and checksum.

    If `output` is not set, the files are temporary and are deleted when Spark shuts down.
    """
    output_dir = output or new_scratch_folder(spark)
    encoder = load_encoder(vocabulary_path("word_bpe_49k.json", vocabularies), end_id=2)
    write_token_files(read_table(spark, source, "documents"), output_dir, encoder)
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def pack_documents(
    spark: SparkSession, source: str, vocabularies: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and return each chunk's position and checksum."""
    chunks_df = pack(
        read_table(spark, source, "documents"), load_packing_encoder(vocabularies)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def round_trip_tokens(
    spark: SparkSession, source: str, vocabularies: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded bytes."""
    ranks = bpe.load_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken", vocabularies))
    return bpe.decode(
        bpe.encode(read_table(spark, source, "documents"), ranks), ranks
    ).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def classify_quality(spark: SparkSession, source: str) -> DataFrame:
    """Score and classify each document's quality, excluding the `held_out` third from training."""
    docs = read_table(spark, source, "documents")
    held_out = _is_in_fold(1, 3)
    model = fit_quality_model(
        docs.filter(~held_out), read_table(spark, source, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    scored_df = score_quality(docs, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def screen_documents(spark: SparkSession, source: str) -> DataFrame:
    """Flag as `kept` the documents that pass the base rules and are not mostly host boilerplate."""
    docs = read_table(spark, source, "documents").select("doc_id", "text", "source")
    base_failed = fails_base_rules(F.col("n_words"), F.col("n_repeat_words"))
    return remove_frequent_lines(
        with_struct_fields(docs, compute_text_signals(F.col("text")))
    ).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & ~F.col("depleted")).alias("kept"),
        "n_removed_lines",
    )


def group_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and its near-duplicate group."""
    groups_df = find_near_duplicates(read_table(spark, source, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


@tidy
def align_tokenizers(
    spark: SparkSession, source: str, vocabularies: str | None = None
) -> DataFrame:
    """Align two tokenizers on each document and report the corpus frequency of its links."""
    tokenizer_a = load_byte_level(vocabulary_path("byte_bpe_50k.json", vocabularies))
    tokenizer_b = load_sentencepiece(
        vocabulary_path("piece_bpe_32k.model", vocabularies)
    )
    summary_cols = ("doc_id", "n_a", "n_b", "n_groups", "n_links")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned_df = align_tokens(
        read_table(spark, source, "documents"), tokenizer_a, tokenizer_b
    )
    materialised_df = materialise(
        aligned_df.select(*summary_cols, "pairs", digest.alias("groups_sha256"))
    )
    link_support_df = with_link_support(materialised_df, count_links(materialised_df))
    return link_support_df.select(*summary_cols, "n_best", "count_sum", "groups_sha256")


def cut_repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove passages repeated from earlier documents.

    Return the byte and span counts for each document, with a digest of its remaining text.
    """
    zero = F.lit(0).cast("long")
    removed_bytes = F.aggregate(
        "removed", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_repeats(read_table(spark, source, "documents")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), zero).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
