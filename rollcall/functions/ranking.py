"""Exact row numbering within groups that does not put a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.session import ensure_checkpoint_dir


def ordinal_within(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                   name: str = "ordinal", partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row within its group in ``order_cols`` order.

    A ``row_number`` window would send every row of a group to one task, and
    one school can hold a large share of all rows.  Instead the rows are
    range-partitioned on (group, order), so a large group spans many
    partitions; each row's position inside its partition comes from
    ``monotonically_increasing_id`` (consecutive within a partition), and the
    rows of the group in earlier partitions come from a small per-(group,
    partition) count table.  The numbered rows are checkpointed so that the
    positions are computed once.  Order columns should make a total order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(group_cols) + list(order_cols)
    numbered = (df.repartitionByRange(n, *[F.col(k) for k in keys])
                .sortWithinPartitions(*keys)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id())
                .checkpoint())
    counts = (numbered.groupBy(*group_cols, "_pid")
              .agg(F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first")))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
    joined = numbered.join(offsets, [*group_cols, "_pid"], "inner")
    return (joined.withColumn(name, F.col("_pos") - F.col("_first") + F.col("_before") + 1)
            .drop("_pid", "_pos", "_cnt", "_first", "_before"))


def spread(df: DataFrame) -> DataFrame:
    """Spread ``df`` over every core before heavy per-row work, if its scan has fewer partitions.

    A few large files (or one row group) give a scan with fewer tasks than
    cores; rows that are about to be multiplied (each sitting by its form's
    questions, say) are then shuffled round-robin first, which moves the
    input once instead of the multiplied rows.  A scan that already has at
    least one partition per core is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
