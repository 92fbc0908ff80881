"""The byte model against a direct calculation, on texts made up for the tests."""

import collections
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from rollcall.llm import prediction

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def direct_model(texts, order):
    """log10 probability of a text, from a dictionary of contexts."""
    follow = collections.defaultdict(collections.Counter)

    def stream(text):
        return b"\n" * order + b" ".join(WORD.findall((text or "").encode().lower())) + b"\n"

    for text in texts:
        s = stream(text)
        for i in range(order, len(s)):
            for k in range(order + 1):
                follow[s[i - k:i]][s[i]] += 1

    def chance(context, byte):
        excluded, p = set(), 1.0
        for k in range(len(context), -1, -1):
            seen = {b: 2 * n - 1 for b, n in follow.get(context[len(context) - k:], {}).items() if b not in excluded}
            if not seen:
                continue
            whole = sum(seen.values()) + len(seen)
            if byte in seen:
                return p * seen[byte] / whole
            p *= len(seen) / whole
            excluded |= set(seen)
        return p / (256 - len(excluded))

    def score(text):
        s = stream(text)
        return sum(math.log10(chance(s[i - order:i], s[i])) for i in range(order, len(s)))

    return score, chance


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    parts = ["an", "der", "to", "sch", "é", "ing", "."]
    texts = [" ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(rng.randint(1, 60))) for _ in range(30)]
    texts += [None, "", " \n\t ", "Ünd  THE\x00x\n", "never seen: 12345 ~~~", "word " * 5000, texts[0], texts[0]]
    return [*enumerate(texts), (0, texts[0]), (None, "the end"), (None, None)]


def test_scores(spark, rows):
    learned = [(i, t) for i, t in rows if i is None or i % 3]
    tokens = collections.Counter(w for _, t in learned for w in [*WORD.findall((t or "").encode().lower()), None])
    total = sum(tokens.values())
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("block", F.lit(1)).withColumn(
        "key", F.lit("x")).repartition(3)
    for order, block_bytes in ((5, 200), (2, 10**6)):
        score, _ = direct_model([t for _, t in learned], order)
        want = []
        for i, t in rows:
            found = [*WORD.findall((t or "").encode().lower()), None]
            base = sum(math.log10((tokens[w] + 1) / (total + len(tokens) + 1)) for w in found)
            want.append((i, len(found), sum(w in tokens for w in found), total, round(base, 6), round(score(t), 6)))
        got = prediction.score_texts(docs, F.expr("doc_id IS NULL OR doc_id % 3 <> 0"), order, block_bytes).collect()
        assert collections.Counter((*r[:4], round(r[4], 6), round(r[5], 6)) for r in got) == collections.Counter(want)


def test_chances_of_all_bytes_add_up_to_one(spark):
    seen = {b"abracadabra": 3, b"abrasive": 2, b"\xc3\xa9": 1}
    grams = collections.Counter()
    for word, times in seen.items():
        padded = b"\n\n" + word
        for i in range(2, len(padded)):
            grams[padded[i - 1] << 16 | padded[i - 2] << 8 | padded[i]] += times
    for context in {g >> 8 for g in grams} | {0x6262, 0x7A7A}:
        for byte in range(256):
            grams[context << 8 | byte] += 0
    table = spark.createDataFrame(list(grams.items()), "key long, n long")
    sums = prediction.context_trie(table, 2).groupBy(F.shiftright("key", 8)).agg(F.sum(F.pow(F.lit(10.0), "log10_p")).alias("p"))
    found = [r["p"] for r in sums.collect()]
    assert len(found) > 10 and all(abs(p - 1) < 1e-9 for p in found)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    row = prediction.score_texts(docs, F.lit(False)).first()
    assert (row["n_known"], row["train_tokens"]) == (0, 0) and abs(row["score"] - 3 * math.log10(1 / 256)) < 1e-9
    assert prediction.score_texts(docs.limit(0)).count() == 0
