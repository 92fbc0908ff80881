"""Published tables have their declared types, sorted rows and few files."""

import os

from rollcall.sources.sinks import current_path, publish_table, read_published


def test_small_table_is_typed_sorted_and_in_one_file(spark, tmp_path):
    root = str(tmp_path / "levels")
    df = spark.range(500).selectExpr("500 - id AS student", "CAST(id % 6 + 7 AS STRING) AS level").repartition(8)
    assert publish_table(df, root, ["student"], partition_by=(), casts={"level": "int"}) == 500
    back = read_published(spark, root)
    assert back.dtypes == [("student", "bigint"), ("level", "int")]
    assert [r["student"] for r in back.collect()] == list(range(1, 501))
    folder = current_path(spark, root).removeprefix("file:")
    assert len([f for f in os.listdir(folder) if f.endswith(".parquet")]) == 1
