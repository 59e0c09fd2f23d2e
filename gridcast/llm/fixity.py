"""Audit replicas of a WARC collection with Merkle trees.

Records are the leaves. Higher levels cover increasingly wide offset ranges up to whole files, then
groups of files, and finally one root per replica. Nodes are addressed by position rather than by
ordinal, so corruption changes only the path to the root. The audit compares the roots and reads
only the children of nodes that differ.
"""

import io
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridcast.llm.files import resolve_filesystem
from gridcast.llm.warc import scan_records
from gridcast.operators.joins import union_all
from gridcast.sources import filesystem
from gridcast.workspace import materialise, tidy

SPLIT_BYTES = 64 << 20

# The lowest-level ranges span 2^16 bytes, and a node has up to 2^8 children.
RANGE_BITS = 16
FAN_OUT_BITS = 8

_SPANS_PER_BATCH = 4096
_RECORD_METADATA_COLUMNS = ("length", "record_id", "uri")
_LEAF_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "file": pa.string(),
        "node": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "state": pa.string(),
        "record_id": pa.string(),
        "uri": pa.string(),
    }
)


@dataclass(frozen=True)
class MerkleLevel:
    """Materialised nodes (`replica`, `file`, `node`, `digest`) and their parent addresses."""

    nodes: DataFrame
    parent_file: Column
    parent_node: Column


@dataclass(frozen=True)
class MerkleTrees:
    """The Merkle trees of all replicas.

    `levels` is ordered bottom-up from the records, whose `node` is their byte offset. `roots` maps
    each replica to its hex-encoded root digest.
    """

    levels: list[MerkleLevel]
    roots: dict[str, str | None]


def _list_archive_files(spark: SparkSession, replica: str, folder: str) -> DataFrame:
    if not filesystem.exists(spark, folder):
        return spark.createDataFrame([], "replica string, file string, size long")
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    path = F.regexp_replace("path", "^[^/]*(//[^/]*)?", "")
    relative_path = F.substr(
        path, F.lit(len(urlsplit(folder, allow_fragments=False).path) + 2)
    )
    return reader.load(folder, "binaryFile").select(
        F.lit(replica).alias("replica"),
        relative_path.alias("file"),
        F.col("length").alias("size"),
    )


def _hash_ranges(
    folders: Mapping[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for replica, name, size, start, stop in zip(*batch.to_pydict().values()):
            arrow_fs, path = resolve_filesystem(f"{folders[replica]}/{name}")
            with io.BufferedReader(arrow_fs.open_input_file(path), 1 << 20) as file:
                spans = scan_records(file, size, start, stop)
                while rows := [
                    (replica, name, *span) for span in islice(spans, _SPANS_PER_BATCH)
                ]:
                    yield pa.record_batch(
                        list(map(list, zip(*rows))), schema=_LEAF_SCHEMA
                    )


def _parents(level: MerkleLevel) -> DataFrame:
    """Compute each parent's digest by hashing its children's sorted addresses and digests."""
    children = F.sort_array(F.collect_list(F.struct("file", "node", "digest")))
    return (
        level.nodes.groupBy("replica", level.parent_file, level.parent_node)
        .agg(F.unhex(F.sha2(F.to_json(children), 256)))
        .toDF("replica", "file", "node", "digest")
    )


def _build_parent_addresses(
    max_file_size: int, file_count: int, fan_out_bits: int
) -> list[tuple[Column, Column]]:
    """Return, for each level, expressions that derive a parent's file and node from its child."""

    def count_levels(node_count: int) -> int:
        return max(0, node_count.bit_length() - 1) // fan_out_bits

    file = F.col("file")
    no_file = F.lit("")
    parent_node = F.shiftright("node", fan_out_bits)
    num_buckets = F.lit(1 << fan_out_bits * count_levels(file_count))
    return [
        (file, F.shiftright("node", RANGE_BITS)),
        *[(file, parent_node)] * count_levels(max_file_size >> RANGE_BITS),
        (no_file, F.pmod(F.xxhash64("file"), num_buckets)),
        *[(no_file, parent_node)] * count_levels(file_count),
    ]


def build_merkle_trees(
    spark: SparkSession,
    replicas: Mapping[str, str],
    split_bytes: int = SPLIT_BYTES,
    fan_out_bits: int = FAN_OUT_BITS,
) -> MerkleTrees:
    """Build a Merkle tree per replica over every byte of its `.warc` and `.warc.gz` files.

    `replicas` maps replica names to folders. Files are read in splits of `split_bytes`, so large
    files are spread across tasks. A replica that is missing or has only empty files has no root.
    """
    folders = {
        name: filesystem.qualify_path(spark, folder)
        for name, folder in replicas.items()
    }
    files_df = materialise(
        union_all(_list_archive_files(spark, *item) for item in folders.items())
    )
    file_stats = files_df.agg(
        F.max("size"), F.count_distinct("file"), F.sum("size")
    ).first()
    max_file_size, file_count, total_bytes = (value or 0 for value in file_stats)
    nodes_df = (
        files_df.where("size > 0")
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))),
        )
        .withColumn("stop", F.least("size", F.col("start") + split_bytes))
        .repartition(
            max(2 * spark.sparkContext.defaultParallelism, total_bytes // split_bytes)
        )
        .mapInArrow(
            lambda batches: _hash_ranges(folders, batches),
            from_arrow_schema(_LEAF_SCHEMA),
        )
    )
    levels = []
    for parent_address in _build_parent_addresses(
        max_file_size, file_count, fan_out_bits
    ):
        levels.append(MerkleLevel(materialise(nodes_df), *parent_address))
        nodes_df = _parents(levels[-1])
    roots = {row.replica: row.digest.hex() for row in nodes_df.collect()}
    return MerkleTrees(levels, {name: roots.get(name) for name in sorted(replicas)})


def find_suspect_spans(trees: MerkleTrees) -> DataFrame:
    """Return the leaves under the lowest-level ranges that differ between replicas."""
    *lower_levels, top_level = trees.levels
    if len(set(trees.roots.values())) == 1:
        return trees.levels[0].nodes.limit(0)
    nodes_df = top_level.nodes
    for level in reversed(lower_levels):
        replicas_agree = (F.count("*") == len(trees.roots)) & (
            F.min("digest") == F.max("digest")
        )
        mismatched_df = materialise(
            nodes_df.groupBy(
                F.col("file").alias("parent_file"), F.col("node").alias("parent_node")
            )
            .agg(replicas_agree.alias("agree"))
            .where(~F.col("agree"))
        )
        same_file = level.parent_file == F.col("parent_file")
        same_node = level.parent_node == F.col("parent_node")
        nodes_df = level.nodes.join(mismatched_df, same_file & same_node, "left_semi")
    return nodes_df


def _find_differing_spans(trees: MerkleTrees) -> DataFrame:
    """Return the spans that at least one replica lacks at their `offset`.

    `in_place` counts the replicas that have the span at that offset. `holders` lists the replicas
    with the highest number of occurrences of the span anywhere in the file.
    """
    in_place_count = F.count("*").over(Window.partitionBy("file", "offset", "digest"))
    spans_df = materialise(
        find_suspect_spans(trees)
        .withColumnRenamed("node", "offset")
        .withColumn("in_place", in_place_count)
        .where(F.col("in_place") < len(trees.roots))
    )
    max_count_entries = F.filter(
        "tally", lambda entry: entry["count"] == F.array_max("tally.count")
    )
    holders_df = (
        spans_df.groupBy("file", "digest", "replica")
        .count()
        .groupBy("file", "digest")
        .agg(F.collect_list(F.struct("replica", "count")).alias("tally"))
        .select("file", "digest", max_count_entries["replica"].alias("holders"))
    )
    return spans_df.join(holders_df, ["file", "digest"])


def _classify_corruption(spans_df: DataFrame, replicas: list[str]) -> DataFrame:
    """Classify each replica's problem at each offset, for spans that not all replicas hold."""
    copies, local_copy, reference_copy, replica = map(
        F.col, ("copies", "own", "sound", "replica")
    )

    def count_votes(copy: Column) -> Column:
        return F.size(copy["holders"])

    intact_copies = F.filter(copies, lambda copy: copy["state"] == "intact")
    top_copies = F.filter(
        intact_copies,
        lambda copy: count_votes(copy)
        == F.array_max(F.transform(intact_copies, count_votes)),
    )
    has_consensus = F.size(F.array_distinct("leaders.digest")) == 1
    lacks_top_copy = F.exists(
        "leaders", lambda copy: ~F.array_contains(copy["holders"], replica)
    )
    problem = (
        F.when(local_copy.isNull(), F.when(lacks_top_copy, "missing"))
        .when(local_copy["state"] != "intact", local_copy["state"])
        .when(reference_copy.isNull(), "disputed")
        .when(local_copy["digest"] != reference_copy["digest"], "altered")
    )
    copy_struct = F.struct(
        "replica", "length", "digest", "state", "record_id", "uri", "holders"
    )
    return (
        spans_df.groupBy("file", "offset")
        .agg(F.sort_array(F.collect_list(copy_struct)).alias("copies"))
        .withColumn("leaders", top_copies)
        .withColumn("sound", F.when(has_consensus, F.get("leaders", 0)))
        .withColumn("replica", F.explode(F.lit(replicas)))
        .withColumn(
            "own", F.get(F.filter(copies, lambda copy: copy["replica"] == replica), 0)
        )
        .select(
            "replica",
            "file",
            "offset",
            problem.alias("problem"),
            *(
                F.coalesce(reference_copy, local_copy)[name].alias(name)
                for name in _RECORD_METADATA_COLUMNS
            ),
            reference_copy["replica"].alias("repair_from"),
        )
        .where(F.isnotnull("problem"))
    )


def locate_corruption(trees: MerkleTrees) -> DataFrame:
    """Return one row per `problem` found in a `replica` at a `file` and `offset`.

    The reference copy of a record is the intact version held by the most replicas. `problem`
    describes how this replica differs from it: `missing`, `unreadable` or `altered`. If intact
    versions tie, each is `disputed`. `length`, `record_id` and `uri` describe the reference copy,
    falling back to the replica's own bytes, and `repair_from` names a replica that has the
    reference copy at this offset. Corruption that is identical in all replicas is not reported.

    Deleted or inserted bytes shift the rest of a file. A record that every replica still holds
    needs no repair, but is reported as `moved` wherever its offset lacks a majority, because an
    index lookup would miss it there.
    """
    spans_df = _find_differing_spans(trees)
    replicas = list(trees.roots)
    held_by_all = F.size("holders") == len(replicas)
    moved_df = (
        spans_df.where(held_by_all & (F.col("state") == "intact"))
        .where(2 * F.col("in_place") <= len(replicas))
        .select(
            "replica",
            "file",
            "offset",
            F.lit("moved").alias("problem"),
            *_RECORD_METADATA_COLUMNS,
        )
    )
    return _classify_corruption(spans_df.where(~held_by_all), replicas).unionByName(
        moved_df, allowMissingColumns=True
    )


@tidy
def audit_replicas(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Build Merkle trees for two or more replicas and run `locate_corruption` on them."""
    if len(replicas) < 2:
        raise ValueError("An audit needs at least two replicas")
    return locate_corruption(build_merkle_trees(spark, replicas))
