"""Shared helpers: reading corpus tables, written stages and connected components."""

from __future__ import annotations

import ctypes
import gc
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.session import ensure_checkpoint_dir

#: White space that separates words: space and the control characters tab to carriage return.
WORD_BREAKS = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """The URI of a new folder for one run's files in the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once and read it back, so later steps neither recompute nor lose it."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id`` and ``text``; NULL text reads as empty."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def with_text_key(docs: DataFrame, key: Callable[[Column], Column], text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``text_key_``, ``key`` computed on the text with NULL as empty.

    Decisions about texts are joined back to whole documents by this column.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.withColumn("text_key_", key(text))


def hand_back_memory() -> None:
    """Return freed memory to the machine.

    Python workers live on from task to task, and what one stage has freed but
    kept would be missing in the next.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim is not None:
        trim(0)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of an undirected edge table.

    The component is named by its smallest node.  Each round points every
    node's larger neighbours at the smallest node it knows, then every node
    and its smaller neighbours at the smallest of those; the rounds end when
    no edge changes, after about log2 of the longest chain.  Minima are
    partial aggregates joined back, so a hub with many neighbours is never
    gathered in one place, and each round is written to the shared folder.
    Self-loops keep a node without other links; NULL ends are ignored.
    """
    edges = written(edges.select(F.col(a).alias("u"), F.col(b).alias("v")).dropna(), "edges")
    nodes = edges.select(F.explode(F.array("u", "v")).alias("node"))
    links = written(edges.where("u <> v").select(F.greatest("u", "v").alias("u"),
                                                 F.least("u", "v").alias("v")).distinct(), "links")

    def towards_least(pairs: DataFrame, larger_only: bool) -> DataFrame:
        least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        kept = pairs.where("v > u") if larger_only else pairs
        out = kept.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        if not larger_only:
            out = out.unionByName(least.select("u", F.col("m").alias("v")))
        return out.where("u <> v").distinct()

    def state(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()

    before = state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = towards_least(both, larger_only=True)
        small = towards_least(large, larger_only=False)
        links = written(small, "links")
        after = state(links)
        if after == before:
            break
        before = after
    return (nodes.distinct().join(links.select(F.col("u").alias("node"), F.col("v").alias("root")), "node", "left")
            .select("node", F.coalesce("root", "node").alias("component")))
