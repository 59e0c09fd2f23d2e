"""Small test corpora and brute-force reference implementations. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "value",
    "row",
    "content",
    "node",
    "part",
    "_key",
    "_record",
    "_content",
    "a.b",
)

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly wh".split(),
    "fr": "eau oi é que ou ai le ment aux è tre ç".split(),
    "ru": "ст но то на ен ов ни ра во ко жи щу".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\n ",
    "one",
    "It's  two spaces, isn't it.\n\n\n  Indented\ttab\r\nCRLF and a trail  ",
    "no break  space  \n wide\u3000 next\u0085 line\x1c sep\x00nul\x0bvertical",
    "é é  \u0301mark ΟΔΟΣ Σ İ 漢字かな 🏁🏁 👩\u200d🔬 ٣٤٥ 12345.678,9",
    "a <|endoftext|> b<|startoftext|>...,, z.z,z ",
    "x" * 3000,
]


def generate_text(num_words: int, seed: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    )


def make_edge_case_rows(first_id: int = 1000) -> list[dict]:
    """Build rows with edge-case texts, a very long text, duplicate rows and ids, and null ids."""
    texts = [*EDGE_CASE_TEXTS, generate_text(60_000, seed=-1)]
    rows = [{"doc_id": first_id + i, "text": text} for i, text in enumerate(texts)]
    duplicate = {
        "doc_id": first_id + 50,
        "text": generate_text(40, -2),
        "lang": "en",
        "source": "odd",
    }
    others = [
        duplicate | {"text": generate_text(40, -3)},
        {"text": generate_text(40, -4)},
        {},
    ]
    return [
        dict.fromkeys(DOCUMENT_SCHEMA.names) | row
        for row in [*rows, duplicate, duplicate, *others]
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == f"my {name}" for row in rows for name in CONFLICTING_COLUMNS
    )


def make_documents_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    df = spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT_SCHEMA))
    return with_conflicting_columns(df.repartition(3, "doc_id"))


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_stored_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
