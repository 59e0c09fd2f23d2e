"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, which is first materialised as Parquet in the
cluster's shared directory. All stages except the last preserve their input columns, regardless of
column names, and return an empty DataFrame for empty input. No stage truncates long texts.

    spark-submit --py-files gridcast.zip corpus_pipeline.py SOURCE OUTPUT
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.jobs import (
    MIN_QUALITY,
    SURROGATE_SECRET_CONFIG_KEY,
    load_packing_encoder,
    read_table,
)
from gridcast.llm.language import drop_unknown_languages, fit_language_models
from gridcast.llm.packing import pack
from gridcast.llm.quality import fit_quality_model, score_quality
from gridcast.llm.simhash import drop_near_duplicates
from gridcast.llm.surrogates import replace_entities
from gridcast.session import build_session
from gridcast.workspace import materialise, tidy

# Keep the cache small: packing runs on executors whose heaps earlier stages have already filled.
_WORD_CACHE_SIZE = 60_000


def _nest_row(docs: DataFrame) -> DataFrame:
    """Select id, text and the full `row` as a struct, so operators cannot overwrite input columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier fitted on all `labels` in `sf_dir`.

    Null text is scored as empty, and long text is not truncated. Duplicate rows get the same
    prediction. If there are no labels, all documents are kept.
    """
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_quality(_nest_row(docs), model)
        .filter(F.col("score") >= MIN_QUALITY)
        .select("row.*")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out texts that are null, contain no letters, or match none of the languages in `lang`.

    The language models are fitted on the input documents. Documents with a null `lang` are still
    classified, and long text is not truncated. Duplicate rows each count towards training and get
    the same prediction.
    """
    return drop_unknown_languages(docs, fit_language_models(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate, keeping the lowest id in each near-duplicate cluster and rows with a null id.

    Exact duplicates collapse to one row. Null and empty texts form a single cluster, and long text
    is not truncated.
    """
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and update `n_chars` to match.

    All rows are kept, including those with null text. Duplicate rows get the same replacements, and
    long text is not truncated.
    """
    pseudonymised_df = replace_entities(
        _nest_row(docs), spark.conf.get(SURROGATE_SECRET_CONFIG_KEY, None)
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length_delta = F.coalesce(F.length("text") - F.length("row.text"), F.lit(0))
        row = row.withField("n_chars", F.col("row.n_chars") + length_delta)
    return pseudonymised_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the chunks with token ids and checksums.

    Null text yields only the end-of-text token, long text spans as many sequences as needed, and
    duplicate rows are packed separately. `packing.assemble_sequences` concatenates the chunks into
    padded rows.
    """
    encoder = load_packing_encoder().remembering(_WORD_CACHE_SIZE)
    return pack(docs, encoder).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii_surrogates", replace_personal_data),
    ("packing", pack_sequences),
]


@tidy
def _run_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages and materialise the result, releasing intermediate data once it is written."""
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, stage) = stages
    return materialise(
        stage(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir)
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the `documents` table in `sf_dir`."""
    return _run_stages(STAGES, spark, sf_dir)


if __name__ == "__main__":
    source, output = sys.argv[1:]
    run(build_session(), source).write.parquet(output)
