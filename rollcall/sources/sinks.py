"""Sinks: versioned tables, native CSV exports and import files.

Every sink writes with Spark's writers, so the work stays distributed and
a lost executor only reruns its own tasks.

Outputs are append-only.  A table lives under a root folder as versions:
each write goes to a fresh ``v-<id>`` folder and, once complete, is made
current by creating an empty marker ``_versions/<time>-v-<id>``; the
current version is the one with the latest marker.  Nothing is ever
deleted or replaced, so a reader sees a whole version, a rerun replaces
what readers see without removing anything, and clearing old versions is
left to the storage's own retention.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Native headings of the results fact export, in file order.
RESULTS_HEADINGS = {
    "time": "Time", "learning_area": "LearningArea", "subject": "SubjectName",
    "class_code": "ClassCode", "teacher": "TeacherCode", "student_code": "StudentCode",
    "result_name": "ResultName", "result_grade": "ResultGrade", "result_score": "ResultScore",
    "type": "Type",
}

VERSIONS = "_versions"

CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_version() -> str:
    return f"v-{uuid.uuid4().hex}"


def write_pointer(spark: SparkSession, root: str, version: str, markers: str = VERSIONS) -> None:
    """Make ``version`` current under ``root`` by creating its marker; nothing is replaced."""
    marker, fs = _jvm_path(spark, f"{root}/{markers}/{time.time_ns():020d}-{version}")
    fs.create(marker, False).close()


def read_pointer(spark: SparkSession, root: str, markers: str = VERSIONS) -> str | None:
    """The current version under ``root`` (latest marker), or None when none was made."""
    folder, fs = _jvm_path(spark, f"{root}/{markers}")
    if not fs.exists(folder):
        return None
    names = sorted(n for n in (s.getPath().getName() for s in fs.listStatus(folder))
                   if "-v-" in n and not n.startswith((".", "_")))
    return names[-1].split("-", 1)[1] if names else None


def current_path(spark: SparkSession, root: str) -> str:
    version = read_pointer(spark, root)
    if version is None:
        raise FileNotFoundError(f"no version written under {root}")
    return f"{root}/{version}"


def write_table(df: DataFrame, root: str, cluster_by: Sequence[str] = (),
                partition_by: Sequence[str] = ("school_id",)) -> tuple[str, int]:
    """Write ``df`` as a new Parquet version under ``root``; return its folder and row count.

    With ``cluster_by``, rows are range-partitioned and sorted on
    (partition columns, cluster columns): a very large school spreads over
    several tasks instead of landing in one, and each file holds a sorted
    run; adaptive execution joins small ranges, so a small table has few files.
    Without it, the rows of a partition folder are brought together first, so
    that the number of files follows the amount of data and not tasks times
    folders; adaptive execution splits a very large school.  An unpartitioned
    table keeps the input's partitioning.  The count is observed during the
    write, with no second pass over the data.
    """
    obs = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    if cluster_by:
        keys = list(partition_by) + list(cluster_by)
        df = df.repartitionByRange(*[F.col(k) for k in keys]).sortWithinPartitions(*keys)
    elif partition_by:
        df = df.hint("rebalance", *[F.col(k) for k in partition_by])
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    version = new_version()
    writer.parquet(f"{root}/{version}")
    rows = int(obs.get["rows"])
    write_pointer(df.sparkSession, root, version)
    return f"{root}/{version}", rows


def publish_table(df: DataFrame, path: str, cluster_by: Sequence[str],
                  partition_by: Sequence[str] = ("school_id",),
                  casts: Mapping[str, str] | None = None) -> int:
    """Publish a typed copy of ``df`` clustered on ``cluster_by`` as the current version; return its rows.

    Columns are cast by name; rows are range-partitioned and sorted on
    (partition columns, cluster columns), so each school's files hold
    contiguous, sorted runs of students.
    """
    if casts:
        df = df.select(*[F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c)
                         for c in df.columns])
    return write_table(df, path, cluster_by, partition_by)[1]


def read_published(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read the current version of a table written by :func:`write_table` or :func:`publish_table`.

    With ``schema``, partition columns get their declared types rather than
    types guessed from folder names.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(current_path(spark, path))


def write_csv(df: DataFrame, root: str, partition_by: Sequence[str] = ("school_id",)) -> tuple[str, int]:
    """Write ``df`` as a new CSV version under ``root``, one folder per partition value.

    Quotes inside quoted text are doubled, spaces are kept, NULL is written
    as an empty field and an empty text as ``""``.
    """
    obs = Observation(f"csv-rows-{uuid.uuid4().hex[:8]}")
    version = new_version()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.options(**CSV_OPTIONS).csv(f"{root}/{version}")
    rows = int(obs.get["rows"])
    write_pointer(df.sparkSession, root, version)
    return f"{root}/{version}", rows


def export_csv(df: DataFrame, root: str, headings: Mapping[str, str],
               partition_by: Sequence[str] = ("school_id",)) -> str:
    """Write chosen columns, in order, under their native headings; return the version folder."""
    cols = [F.col(c).alias(h) for c, h in headings.items()]
    return write_csv(df.select(*partition_by, *cols), root, partition_by)[0]


def read_export_csv(spark: SparkSession, root: str, schema) -> DataFrame:
    """Read the current version of a CSV export with its declared schema.

    An unquoted empty field is NULL and a quoted one (``""``) an empty
    text: the parser hands unquoted empties over as ``nullValue``, so a
    marker no export holds keeps the two apart.
    """
    return (spark.read.options(**CSV_OPTIONS).option("multiLine", True)
            .option("nullValue", "\u0000").schema(schema).csv(current_path(spark, root)))


def write_import_files(files: DataFrame, root: str) -> int:
    """One CSV file per (school, file kind, batch) of import rows, as a new version; return the rows.

    Rows are shuffled on the batch key so each batch lands in exactly one
    task and one file; update batches hold at most their batch size.
    """
    parts = ["school_id", "file_kind", "batch"]
    return write_csv(files.repartition(*parts), root, parts)[1]
