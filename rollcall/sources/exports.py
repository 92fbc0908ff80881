"""Readers of native export files: CSV by heading or by position, and script payloads."""

from __future__ import annotations

import csv
import re
from collections.abc import Collection, Mapping
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.lookups import MAX_BROADCAST_ROWS, map_lookup

HEAD_BYTES = 1 << 16


def _open_file_system(path: str):
    """(file system, path within it) for a Hadoop-style path, local or remote."""
    from pyarrow import fs as pafs
    if path.startswith("file:"):
        local = path[len("file:"):]
        if local.startswith("//"):
            local = "/" + local[2:].split("/", 1)[1]
        return pafs.LocalFileSystem(), local
    if path.startswith("s3a://"):
        path = "s3://" + path[len("s3a://"):]
    return pafs.FileSystem.from_uri(quote(path, safe=":/=@"))


def _first_line(uri: str) -> str:
    """The first line of a file, read from its start only."""
    filesystem, path = _open_file_system(uri)
    head = b""
    with filesystem.open_input_stream(path) as stream:
        while b"\n" not in head:
            chunk = stream.read(HEAD_BYTES)
            if not chunk:
                break
            head += chunk
    return head.split(b"\n", 1)[0].decode("utf-8-sig").rstrip("\r")


def _header_batches(batches):
    import pyarrow as pa
    for batch in batches:
        uris = batch.column("path").to_pylist()
        yield pa.RecordBatch.from_pydict(
            {"file_path": batch.column("file_path").to_pylist(), "header": [_first_line(u) for u in uris]},
            schema=pa.schema([("file_path", pa.string()), ("header", pa.string())]))


def file_headers(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """(file_path, header) of every CSV file under ``root``: each file's first line.

    Files are listed without reading them (only the path column of the
    binary-file source is selected), and each task reads just the head of its
    files, so finding the layouts costs a few kilobytes per file, not a pass
    over the data.  Paths are those of the readers' ``_metadata.file_path``.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", glob).load(root).select("path", F.col("_metadata.file_path").alias("file_path")))
    return files.mapInArrow(_header_batches, "file_path string, header string")


def snake_case(heading: str) -> str:
    """``'Grammar & Punctuation_nb'`` -> ``'grammar_punctuation_nb'``."""
    words = re.findall(r"[A-Za-z0-9]+", heading)
    return "_".join(w.lower() for w in words)


def path_value(path: Column, name: str) -> Column:
    """The value of a ``<name>=<value>`` folder in a file path, URL-decoded."""
    raw = F.regexp_extract(path, f"/{re.escape(name)}=([^/]+)/", 1)
    return F.when(raw != "", F.url_decode(F.regexp_replace(raw, r"\+", "%2B")))


def _columns_of(header: str, renames: Mapping[str, str] | None) -> dict[str, int]:
    """Column name to position of a header line; of a repeated heading the first."""
    columns: dict[str, int] = {}
    for i, heading in enumerate(next(csv.reader([header]), [])):
        name = heading.strip()
        columns.setdefault((renames or {}).get(name, snake_case(name)), i)
    return columns


def skipped_exports(spark: SparkSession, root: str, required: Collection[str],
                    renames: Mapping[str, str] | None = None) -> DataFrame:
    """``file_path, missing`` of every CSV file under ``root`` that lacks a required column."""
    headers = file_headers(spark, root)
    missing = {}
    for row in headers.select("header").distinct().collect():
        columns = _columns_of(row["header"], renames)
        missing[row["header"]] = ", ".join(c for c in required if c not in columns) or None
    return (headers.select("file_path", map_lookup(missing, F.col("header"), "string").alias("missing"))
            .where("missing IS NOT NULL"))


def scan_csv_exports(spark: SparkSession, root: str, schema: Mapping[str, str],
                     renames: Mapping[str, str] | None = None,
                     path_columns: Mapping[str, str] | None = None,
                     required: Collection[str] = (), literal: bool = False) -> DataFrame:
    """Read many CSV exports whose headings differ and align the columns by name.

    Spark's CSV reader aligns columns by position, which silently swaps
    columns across files with different heading orders.  All files are read
    in one scan by position, and each row takes its fields from where its
    file's header line names them.  Only the distinct header lines (a few,
    however many files) reach the driver.  Headings are trimmed and turned
    into snake case (or renamed through ``renames``); columns a file lacks
    are NULL; values are cast to ``schema``.

    Files without all ``required`` columns are left out whole
    (:func:`skipped_exports` lists them).  With ``literal`` every text comes
    back as written: line breaks inside quotes are kept, an unquoted empty
    field is NULL and a quoted one empty text; a file is then read by one task.

    Adds ``source_file``, the file's name, and each of ``path_columns`` (name
    to type) from a ``<name>=<value>`` folder above the file; a
    ``source_file`` folder, where present, names the export.
    """
    headers = file_headers(spark, root)
    found = headers.groupBy("header").count().collect()
    if not found:
        raise ValueError(f"no CSV exports under {root}")
    layouts = {r["header"]: _columns_of(r["header"], renames) for r in found}
    taken = [h for h, columns in layouts.items() if all(c in columns for c in required)]
    files = headers.select("file_path", map_lookup({h: i for i, h in enumerate(taken)}, F.col("header"), "int")
                           .alias("layout")).where("layout IS NOT NULL")
    if sum(r["count"] for r in found) <= MAX_BROADCAST_ROWS:
        files = F.broadcast(files)

    width = max([1, *[1 + max(columns.values(), default=0) for columns in layouts.values()]])
    reader = spark.read.options(header=True, escape='"', recursiveFileLookup=True, pathGlobFilter="*.csv")
    if literal:
        reader = reader.options(multiLine=True, nullValue="\u0000")
    rows = reader.schema(", ".join(f"`_c{i}` string" for i in range(width))).csv(root).select(
        "*", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"))

    def field(name: str) -> Column:
        at: dict[int, list[int]] = {}
        for i, header in enumerate(taken):
            if name in layouts[header]:
                at.setdefault(layouts[header][name], []).append(i)
        return F.coalesce(F.lit(None).cast("string"),
                          *[F.when(F.col("layout").isin(of), F.col(f"_c{position}")) for position, of in at.items()])

    path = F.col("file_path")
    name = F.url_decode(F.regexp_replace("file_name", r"\+", "%2B"))
    return rows.join(files, "file_path").select(
        *[field(c).try_cast(t).alias(c) for c, t in schema.items()],
        *[path_value(path, c).try_cast(t).alias(c) for c, t in (path_columns or {}).items()],
        F.coalesce(path_value(path, "source_file"), name).alias("source_file"))


def scan_positional_csv(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Read CSV exports by column position, skipping each file's header line.

    ``schema`` names the columns in file order, followed by any partition
    columns of the folder layout (such as ``school_id`` and ``source_file``
    folders), which Spark fills from the paths.
    """
    return (spark.read.option("header", True).option("enforceSchema", True)
            .option("escape", '"').schema(schema).csv(root))


def script_document(text: Column, schema: str, prefix_chars: int = 11, options: Mapping[str, str] | None = None) -> Column:
    """The first line of a payload script, less a fixed-length prefix, as a struct."""
    first_line = F.substring_index(text, "\n", 1)
    return F.from_json(F.substring(first_line, prefix_chars + 1, 1 << 30), schema, dict(options or {}))


def scan_script_payloads(spark: SparkSession, root: str, schema: str,
                         prefix_chars: int = 11) -> DataFrame:
    """Script payload files: the first line, less a fixed-length prefix, as JSON.

    Each file is one document and cannot be split, so parallelism comes
    from the number of files; parsing stays in the JVM (``from_json``).
    """
    files = spark.read.option("recursiveFileLookup", True).text(root, wholetext=True)
    return (files.select(F.col("_metadata.file_path").alias("path"),
                         script_document(F.col("value"), schema, prefix_chars).alias("doc"))
            .select("path", "doc.*"))


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    """Saved pages and text documents under ``root`` as ``(path, body)``, one row per file.

    A page is parsed whole, so parallelism comes from the number of files;
    every file is one bounded document.
    """
    return (spark.read.option("recursiveFileLookup", True).text(root, wholetext=True)
            .select(F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))
                    .alias("path"), F.col("value").alias("body")))


# The certificate portal's pipe-delimited reports: columns in file order (its headings in
# snake case), whether a footer line follows the rows, and whether blanks become empty text.
PIPE_LAYOUTS = {
    "external_results": (
        ("unit_code", "unit_name", "class_code", "semester", "teacher_code", "teacher_name",
         "year_level", "form_group", "student_number", "student_name", "gender", "unit_3_result",
         "unit_4_result", "ga_1_result", "ga_2_result", "ga_3_result", "study_score", "blank"),
        False, False),
    "school_program": (
        ("unit_code", "unit_name", "teacher_code", "teacher_name", "semester", "class_code",
         "class_size", "time_block"),
        True, True),
    "personal_details": (
        ("year_level", "form_group", "student_number", "family_name", "first_name", "second_name",
         "external_id", "gender", "phone_number", "date_of_birth", "course"),
        True, True),
}


# The null marker keeps empty fields and quoted empty texts apart: no report holds it.
PIPE_OPTIONS = {"sep": "|", "escape": '"', "nullValue": "\u0000"}


def scan_pipe_report(spark: SparkSession, root: str, layout: str, path_columns: Collection[str] = ()) -> DataFrame:
    """One of the portal's pipe-delimited reports (see ``PIPE_LAYOUTS``) under ``root``."""
    columns, footer, fill = PIPE_LAYOUTS[layout]
    return scan_pipe_reports(spark, root, list(columns), drop_footer=footer, fill_blanks=fill,
                             path_columns=path_columns)


def scan_pipe_reports(spark: SparkSession, root: str, columns: list[str],
                      drop_footer: bool = False, fill_blanks: bool = False,
                      path_columns: Collection[str] = ()) -> DataFrame:
    """Pipe-delimited reports: the header line dropped, optionally the footer line too.

    Each file is read whole to know which line is last; the lines are then
    exploded with their positions and parsed as CSV with ``|`` between
    fields, all as text.  An empty field is NULL and a quoted empty one
    (``""``) an empty text; with ``fill_blanks`` both become empty text.

    Adds the text of each of ``path_columns`` from a ``<name>=<value>`` folder
    above the file.
    """
    # Only the last characters can be closing line ends; a plain line feed splits without a regular expression.
    head = F.left("body", F.length("body") - 4)
    text = F.concat(head, F.regexp_replace(F.right("body", F.lit(4)), r"\r?\n$", ""))
    lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    # Lines are counted and paths are read before the explode: after it, each line would do so again.
    files = read_pages(spark, root).select("path", *[path_value(F.col("path"), c).alias(c) for c in path_columns],
                                           lines.alias("lines"), F.size(lines).alias("n"))
    # Of an inner explode, Spark first filters files without lines, and splits each file again for that.
    exploded = files.select("path", *path_columns, F.posexplode_outer("lines").alias("pos", "line"), "n")
    keep = F.col("pos") > 0
    if drop_footer:
        keep = keep & (F.col("pos") < F.col("n") - 1)
    schema = ", ".join(f"`{c}` string" for c in columns)
    parsed = (exploded.where(keep)
              .select("path", *path_columns, "pos", F.from_csv("line", schema, PIPE_OPTIONS).alias("r"))
              .select("path", F.col("pos").alias("line"), "r.*", *path_columns))
    return parsed.fillna("", subset=columns) if fill_blanks else parsed


def scan_json_records(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Records of every file under ``root`` that holds a JSON array, read with a declared schema.

    Each file is parsed whole (a JSON array cannot be split), so parallelism
    comes from the number of files; every element becomes a row.  Adds
    ``source_file`` and any ``<name>=<value>`` folder columns Spark finds.
    """
    return (spark.read.schema(schema).option("multiLine", True).option("recursiveFileLookup", True)
            .json(root)
            .withColumn("source_file",
                        F.url_decode(F.regexp_replace(F.col("_metadata.file_name"), r"\+", "%2B"))))
