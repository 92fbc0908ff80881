"""What changed between two versions of a published table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def differing_ranges(old: DataFrame, new: DataFrame, range_cols: Sequence[str]) -> DataFrame:
    """The values of ``range_cols`` under which the two versions hold different rows.

    Each range is reduced to its row count and the sums of two 64-bit row
    hashes, so neither version is shuffled or sorted row by row.
    """
    def fingerprints(version: DataFrame, name: str) -> DataFrame:
        # Hashes skip NULLs, so which columns are NULL is hashed too.
        row = [*version.columns, *[F.col(c).isNull() for c in version.columns]]
        sums = [F.sum(F.xxhash64(F.lit(seed), *row).cast("decimal(38,0)")) for seed in (1, 2)]
        return version.groupBy(*range_cols).agg(F.struct(F.count("*").alias("n"), *[
            s.alias(f"s{i}") for i, s in enumerate(sums)]).alias(name))

    a, b = fingerprints(old, "old_print").alias("a"), fingerprints(new.select(*old.columns), "new_print").alias("b")
    same_range = F.lit(True)
    for c in range_cols:
        same_range = same_range & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    return (a.join(b, same_range, "full").where(~F.col("old_print").eqNullSafe(F.col("new_print")))
            .select(*[F.coalesce(f"a.{c}", f"b.{c}").alias(c) for c in range_cols]))


def version_changes(old: DataFrame, new: DataFrame, keys: Sequence[str], range_cols: Sequence[str]) -> DataFrame:
    """Rows added, removed and changed from ``old`` to ``new``, one for each key that differs.

    ``keys`` identify a row in both versions and are never NULL; ``range_cols``
    are some of them.  Only ranges with different fingerprints are compared row
    by row.  ``old_`` and ``new_`` columns hold each version's values, NULL
    where it lacks the key, so applying the rows to the old version gives the
    new one.
    """
    values = [c for c in old.columns if c not in keys]
    ranges = differing_ranges(old, new, range_cols)

    def side(version: DataFrame, name: str) -> DataFrame:
        return version.join(ranges, list(range_cols), "left_semi").select(
            *keys, F.lit(True).alias(f"in_{name}"), *[F.col(c).alias(f"{name}_{c}") for c in values])

    both = side(old, "old").join(side(new, "new"), list(keys), "full")
    change = F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "removed")
    for c in values:
        change = change.when(~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")), "changed")
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        *keys, "change", *[f"{name}_{c}" for c in values for name in ("old", "new")])
