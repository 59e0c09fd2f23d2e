"""Tests that many small files are packed into few partitions on read."""

from gridcast.sources.filesystem import get_total_size
from gridcast.sources.text_lines import read_lines
from tests.support import configured, recorded_writes


def test_small_files_share_partitions_and_preserve_line_numbers(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    file_ids = range(5 * parallelism)
    for file_id in file_ids:
        (tmp_path / f"{file_id}.csv").write_text(f"head\n{file_id}\nlast")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        with recorded_writes() as written_dfs:
            lines = read_lines(spark, str(tmp_path)).collect()
        assert written_dfs[0].rdd.getNumPartitions() <= 2 * parallelism
    assert sorted((path.split("/")[-1], *fields) for path, *fields in lines) == sorted(
        (f"{file_id}.csv", *line)
        for file_id in file_ids
        for line in enumerate(["head", str(file_id), "last"], 1)
    )


def test_get_total_size_handles_directory_file_and_glob(spark, tmp_path):
    for name, size in {"a.csv": 3, "b.csv": 40, "c.txt": 500}.items():
        (tmp_path / name).write_text("x" * size)
    sizes = [
        get_total_size(spark, f"{tmp_path}/{name}")
        for name in ("", "a.csv", "*.csv", "none")
    ]
    assert sizes == [543, 3, 43, 0]
