"""The daily attendance table kept current as half-day files arrive.

Rows arrive up to a term late or later, and a late row changes the rate of a
day written long before.  So no day is ever closed: each batch of files writes
the sums and counts of its own rows per school, day and student, and readers add
up what all batches wrote.  A batch never reads earlier rows and no state is
held in memory, however late a row may be.

The files and markers are those of :mod:`rollcall.streaming.exports`: a run takes
every file present and stops, the next one goes on after the last finished
batch, and a batch that is repeated after a crash counts once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import attendance as att
from rollcall.sources.sinks import read_pointer
from rollcall.sources.tables import SCHEMAS
from rollcall.streaming.exports import (BASES, BATCHES, COMPACT_AFTER, _begun_version, _current_sums, _export_stream,
                                        _make_current, _write_sums)


def run_attendance_stream(spark: SparkSession, landing: str, root: str, refresh: bool = False,
                          compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Add the half-day files not yet taken; return the daily attendance table.

    Once more than ``compact_after`` batches follow the latest base, the run
    adds all up into a new one.  ``refresh`` begins a new version from all files.
    """
    def prepare(path: str) -> None:
        nothing = att.attendance_sums(spark.createDataFrame([], SCHEMAS["attendance"]))
        _write_sums(spark, nothing, os.path.join(path, "sums"), BASES, 0)

    version = _begun_version(spark, root, refresh, prepare)
    path = os.path.join(root, version)
    sums_root = os.path.join(path, "sums")

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        _write_sums(spark, att.attendance_sums(batch), sums_root, BATCHES, batch_id + 1)

    query = (_export_stream(spark, landing, "attendance").writeStream.foreachBatch(add_batch)
             .option("checkpointLocation", os.path.join(path, "_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    folders = _current_sums(spark, sums_root)
    if len(folders) - 1 > compact_after:
        _write_sums(spark, att.add_attendance(spark.read.parquet(*folders.values())), sums_root, BASES, max(folders))
    _make_current(spark, root, version)
    return read_attendance(spark, root)


def read_attendance(spark: SparkSession, root: str) -> DataFrame:
    """The current daily attendance table: the rates of all sums written so far."""
    folders = _current_sums(spark, os.path.join(root, read_pointer(spark, root), "sums"))
    return att.attendance_rates(att.add_attendance(spark.read.parquet(*folders.values())))
