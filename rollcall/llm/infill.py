"""Documents rearranged for training on filling in a missing middle.

A text is cut at two random places into prefix, middle and suffix, and the
middle moves to the end::

    psm   <P>prefix<S>suffix<M>middle
    spm   <S>suffix<P>prefix<M>middle

Cuts fall between units: runs of the letters A to Z in either case, and single
characters otherwise.  Units and code points are counted once for each block of
``block_bytes`` bytes and kept in a Fenwick tree; a binary descent finds the
block of a cut, and only that block is searched.

Cuts and form follow from a document's id and ``seed``, so a rerun gives the same
output.  A share of the texts, empty ones, and those that hold one of the marks
stay as they are (``plain``), so :func:`restored` always gives back the text.
NULL texts are empty, a NULL id counts as an empty one, repeated rows get the
same result each, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.common import id_and_text, table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED, PLAIN_PERCENT, SPM_PERCENT, BLOCK_BYTES = "1", 10, 20, 1024
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_CUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class UnitIndex:
    """Where the units of a UTF-8 text end, and how many code points lie before."""

    def __init__(self, text: bytes, block_bytes: int = BLOCK_BYTES):
        self.data, self.block_bytes = np.frombuffer(text, np.uint8), block_bytes
        blocks = np.arange(0, len(text), block_bytes)
        firsts = self._firsts(0, len(text))
        points = self._points(0, len(text))
        sums = np.zeros((len(blocks) + 1, 2), np.int64)
        if len(blocks):
            sums[1:, 0], sums[1:, 1] = np.add.reduceat(firsts, blocks, dtype=np.int64), np.add.reduceat(
                points, blocks, dtype=np.int64)
        self.n_units = int(sums[:, 0].sum())
        # Node i holds the sums of the last (i & -i) blocks up to block i.
        running, nodes = sums.cumsum(axis=0), np.arange(len(sums))
        self.tree = running - running[nodes - (nodes & -nodes)]

    def _points(self, start: int, stop: int) -> np.ndarray:
        """Whether each byte begins a code point."""
        return (self.data[start:stop] & 0xC0) != 0x80

    def _firsts(self, start: int, stop: int) -> np.ndarray:
        """Whether each byte begins a unit."""
        letter = _LETTER[self.data[start:stop]]
        before = np.empty_like(letter)
        before[1:] = letter[:-1]
        before[:1] = start > 0 and _LETTER[self.data[start - 1]]
        return self._points(start, stop) & ~(letter & before)

    def cut(self, units: int) -> tuple[int, int]:
        """The byte and code point at which the first ``units`` units end."""
        # That is where the next unit begins: skip all blocks with at most `units` beginnings before it.
        node, left, chars = 0, units, 0
        step = 1 << (len(self.tree) - 1).bit_length()
        while step:
            if node + step < len(self.tree) and self.tree[node + step, 0] <= left:
                node += step
                left -= int(self.tree[node, 0])
                chars += int(self.tree[node, 1])
            step >>= 1
        start = node * self.block_bytes
        stop = min(start + self.block_bytes, len(self.data))
        if start >= stop:
            return len(self.data), chars
        at = int(np.flatnonzero(self._firsts(start, stop))[left])
        return start + at, chars + int(self._points(start, start + at).sum())


def rearranged(text: str, draws: tuple[int, int, int, int], block_bytes: int = BLOCK_BYTES,
               plain_percent: int = PLAIN_PERCENT, spm_percent: int = SPM_PERCENT) -> tuple:
    """``n, form, prefix_chars, middle_chars, output`` of one text, given four random numbers."""
    data = text.encode()
    index = UnitIndex(data, block_bytes)
    if not text or draws[2] % 100 >= 100 - plain_percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return index.n_units, "plain", None, None, text
    (a, a_chars), (b, b_chars) = (index.cut(u) for u in sorted(d % (index.n_units + 1) for d in draws[:2]))
    prefix, middle, suffix = data[:a].decode(), data[a:b].decode(), data[b:].decode()
    if draws[3] % 100 < spm_percent:
        form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return index.n_units, form, a_chars, b_chars - a_chars, output


def fill_in_middle(docs: DataFrame, seed: str = SEED, block_bytes: int = BLOCK_BYTES, plain_percent: int = PLAIN_PERCENT,
                   spm_percent: int = SPM_PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row; ``n`` counts units."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long").alias(f"draw_{k}") for k in range(4)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = zip(*(batch[f"draw_{k}"].to_pylist() for k in range(4)))
            rows = [rearranged(text.as_py(), d, block_bytes, plain_percent, spm_percent)
                    for text, d in zip(batch["text"], numbers)]
            if rows:
                n, form, prefix, middle, output = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                     pa.array(middle, pa.int64()), pa.array(output, pa.string())], [c.split()[0] for c in _CUT.split(", ")])

    return id_and_text(docs, id_col, text_col).select("doc_id", "text", *draws).mapInArrow(cut, _CUT)


def restored(output: Column, form: Column) -> Column:
    """The text from which ``output`` was made."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)

    def joined(*order: int) -> Column:
        return F.concat(*[F.get(parts, F.lit(i)) for i in order])

    return F.when(form == "psm", joined(1, 3, 2)).when(form == "spm", joined(2, 3, 1)).otherwise(output)


def infill_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents rearranged, with digests of each output and of the text restored from it."""
    made = fill_in_middle(table(spark, tables_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
