from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sparkmine.sources.files import read_csv, write_csv, write_lines


@pytest.fixture
def in_parts(spark):
    """Keeps adaptive execution from merging small part files."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def parts(folder) -> list[list[str]]:
    return [p.read_text().splitlines() for p in sorted(Path(folder).glob("part-*")) if p.stat().st_size]


def test_lines_are_in_order_across_files(spark, tmp_path, in_parts):
    rows = spark.range(1000).select(((F.col("id") * 7) % 1000).alias("n")).repartition(5)
    write_lines(rows, f"{tmp_path}/out", F.col("n").cast("string"), ["n"], header="number")
    files = parts(tmp_path / "out")
    assert len(files) > 1
    assert sum(files, []) == ["number", *map(str, range(1000))]


def test_csv_files_are_in_order_and_read_back(spark, tmp_path, in_parts):
    rows = spark.range(100).select(F.col("id").alias("n"), F.concat(F.lit('a, "b" '), "id").alias("name")).repartition(3)
    write_csv(rows, f"{tmp_path}/out", ["name", "n"], ["n"], header=["The Name", "N"])
    files = parts(tmp_path / "out")
    assert len(files) > 1 and all(f[0] == "The Name,N" for f in files)
    assert [int(line.rsplit(",", 1)[1]) for f in files for line in f[1:]] == list(range(100))
    back = spark.read.option("header", True).option("escape", "\\").csv(f"{tmp_path}/out")
    assert {(r["The Name"], int(r["N"])) for r in back.collect()} == {(f'a, "b" {i}', i) for i in range(100)}
    assert read_csv(spark, f"{tmp_path}/out", "name string, n int").agg(F.sum("n")).first()[0] == 4950
