"""Incremental ingest of export files and a results summary kept current as they arrive.

Exports land as Parquet files under ``<landing>/source_file=<name>/``, or under
``<landing>/school_id=<id>/source_file=<name>/`` where each school sends its own.
Both jobs read the landing folder as a file stream, whose checkpoint
records every file already taken: a run started again after a stop or a
crash resumes where the last committed batch ended, so each file lands
once.  Runs use ``trigger(availableNow=True)``: each run takes every file
present when it starts, in bounded batches, and stops.

Tables are versioned folders under a root; a version becomes current when
its marker is created (see :mod:`rollcall.sources.sinks`).  A forced
refresh builds a new version from every file, with a fresh checkpoint, and
then marks it current; readers never see a half-built table and nothing is
deleted or overwritten.  A version is recorded as begun before its stream
starts, so when a first run or a refresh is stopped midway, the next run
(without ``refresh``) goes on with it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import dimensions as dims
from rollcall.operators import reports as rep
from rollcall.sources.sinks import new_version, read_pointer, write_pointer
from rollcall.sources.tables import SCHEMAS, Tables

#: Files a micro-batch takes at most.  Every batch has a fixed cost, which small
#: batches of small files would pay thousands of times; a batch is spread over all tasks.
FILES_PER_BATCH = 4096
#: Markers of versions whose stream has begun.
BEGUN = "_begun"


def _begun_version(spark: SparkSession, root: str, refresh: bool,
                   prepare: Callable[[str], None] = lambda path: None) -> str:
    """The version begun last, or a new one, prepared and recorded, on ``refresh`` or without any."""
    version = None if refresh else read_pointer(spark, root, BEGUN)
    if version is None:
        version = new_version()
        prepare(os.path.join(root, version))
        write_pointer(spark, root, version, BEGUN)
    return version


def _make_current(spark: SparkSession, root: str, version: str) -> None:
    if read_pointer(spark, root) != version:
        write_pointer(spark, root, version)


def _export_stream(spark: SparkSession, landing: str, table: str) -> DataFrame:
    return (spark.readStream.schema(SCHEMAS[table])
            .option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(landing))


def ingest_report_exports(spark: SparkSession, landing: str, root: str,
                          refresh: bool = False) -> DataFrame:
    """Append report rows of files not yet seen to the raw table; return the raw table.

    The file sink commits each batch's files in its own log, so a batch
    replayed after a crash is not written twice and readers of the folder
    see only committed files.  ``refresh`` rebuilds the table from all
    files as a new version.
    """
    version = _begun_version(spark, root, refresh)
    path = os.path.join(root, version)
    query = (_export_stream(spark, landing, "semester_reports").writeStream
             .format("parquet").outputMode("append")
             .option("checkpointLocation", os.path.join(path, "_checkpoint"))
             .trigger(availableNow=True).start(os.path.join(path, "data")))
    query.awaitTermination()
    _make_current(spark, root, version)
    return read_report_exports(spark, root)


def read_report_exports(spark: SparkSession, root: str) -> DataFrame:
    """The current raw report table: every landed row as often as it occurs in the files."""
    version = read_pointer(spark, root)
    columns = [c.split()[0] for c in SCHEMAS["semester_reports"].split(", ")]
    return (spark.read.schema(SCHEMAS["semester_reports"])
            .parquet(os.path.join(root, version, "data")).select(*columns))


BATCHES, BASES = "_batches", "_bases"
#: Batches after which a run adds them up into one base.
COMPACT_AFTER = 64


def _marker_names(spark: SparkSession, folder_path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(folder_path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    return sorted(n for n in (st.getPath().getName() for st in fs.listStatus(folder))
                  if not n.startswith((".", "_")))


def _write_sums(spark: SparkSession, sums: DataFrame, sums_root: str, kind: str, index: int) -> None:
    """Write sums as a new folder, then create the marker that lets readers see it."""
    name = f"{index:012d}-{uuid.uuid4().hex[:12]}"
    sums.write.mode("errorifexists").parquet(os.path.join(sums_root, f"sums-{name}"))
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(sums_root, kind, name))
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()


def _current_sums(spark: SparkSession, sums_root: str) -> dict[int, str]:
    """The folder of the latest base and of each batch after it, by number.

    A batch replayed after a crash has several folders with the same sums;
    one of them counts.
    """
    base = _marker_names(spark, os.path.join(sums_root, BASES))[-1]
    names = {int(base[:12]): base}
    for name in _marker_names(spark, os.path.join(sums_root, BATCHES)):
        if int(name[:12]) > int(base[:12]):
            names[int(name[:12])] = name
    return {i: os.path.join(sums_root, f"sums-{name}") for i, name in names.items()}


def run_results_summary_stream(spark: SparkSession, landing: str, tables_dir: str, root: str,
                               refresh: bool = False, compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Keep the results summary current as report files arrive; return the summary.

    Classes, enrolments and learning tasks are static and read from
    ``tables_dir`` when a version begins; report files stream in from
    ``landing``.  Each batch writes the exact score totals and counts of its
    own rows per summary key, and readers add them up, so no batch reads
    earlier rows.  The learning tasks' sums are the first base.  Once more
    than ``compact_after`` batches follow the latest base, the run adds all
    up into a new one.  Nothing is overwritten.
    """
    def prepare(path: str) -> None:
        t = Tables(spark, tables_dir)
        dims.classes_dim(t.classes).write.parquet(os.path.join(path, "classes"))
        classes_typed = spark.read.parquet(os.path.join(path, "classes"))
        tasks = rep.learning_task_results(
            t.learning_tasks, dims.enrolments_dim(t.enrolments, classes_typed), classes_typed)
        _write_sums(spark, rep.result_sums(tasks), os.path.join(path, "sums"), BASES, 0)

    version = _begun_version(spark, root, refresh, prepare)
    path = os.path.join(root, version)
    sums_root = os.path.join(path, "sums")
    classes_typed = spark.read.parquet(os.path.join(path, "classes"))

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        results = rep.semester_report_results(batch, classes_typed)
        _write_sums(spark, rep.result_sums(results), sums_root, BATCHES, batch_id + 1)

    query = (_export_stream(spark, landing, "semester_reports").writeStream.foreachBatch(add_batch)
             .option("checkpointLocation", os.path.join(path, "_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    folders = _current_sums(spark, sums_root)
    if len(folders) - 1 > compact_after:
        _write_sums(spark, rep.add_sums(spark.read.parquet(*folders.values())), sums_root, BASES, max(folders))
    _make_current(spark, root, version)
    return read_results_summary(spark, root)


def read_results_summary(spark: SparkSession, root: str) -> DataFrame:
    """The current streamed results summary: the means of all sums written so far."""
    folders = _current_sums(spark, os.path.join(root, read_pointer(spark, root), "sums"))
    return rep.summary_means(rep.add_sums(spark.read.parquet(*folders.values())))
