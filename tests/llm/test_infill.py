"""Cuts of texts against a direct search, and exact round trips."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from rollcall.llm import infill

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def texts():
    rng = random.Random(12)
    found = ["", "a", " ", "é", "word", "ab cd", "\n\n", "a<P", "<S", "x<M", "holds <M> itself", "a" * 5000, "é" * 3000, "😀b" * 700]
    return found + ["".join(rng.choices("abc XY\né😀<PSM", k=rng.randint(1, 400))) for _ in range(150)]


def test_cuts_against_direct_search():
    for text in texts():
        units = UNIT.findall(text)
        for block in (4, 64, 1024):
            index = infill.UnitIndex(text.encode(), block)
            assert index.n_units == len(units)
            for k in {0, 1, len(units) // 2, len(units) - 1, len(units)} - {-1}:
                if k <= len(units):
                    before = "".join(units[:k])
                    assert index.cut(k) == (len(before.encode()), len(before))


def test_rearranged_documents(spark):
    rows = [*enumerate(texts()), (7, "again"), (7, "again"), (None, "no id"), (900, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("form", F.lit(1)).repartition(3)
    got = infill.fill_in_middle(docs).withColumn("restored", infill.restored(F.col("output"), F.col("form"))).collect()
    want = []
    for doc_id, text in rows:
        text = text or ""
        digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        units = UNIT.findall(text)
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            want.append((doc_id, len(units), "plain", None, None, text, text))
        elif h[3] % 100 < 20:
            want.append((doc_id, len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}", text))
        else:
            want.append((doc_id, len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}", text))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(docs.limit(0)).count() == 0
