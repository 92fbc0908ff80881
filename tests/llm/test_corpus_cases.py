"""Small corpora with odd rows, compared with brute force or read back exactly.

All texts are made up for the tests.
"""

import collections
import hashlib
import itertools
import os
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rollcall.llm import (chat, common, decontamination, near_duplicates, packing, quality, repeats, sharding, tokens,
                          toxicity, urls)
from rollcall.llm.prefix_tree import similar_links
from rollcall.llm.suffixes import repeated_starts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n, pool=4000):
    return " ".join(f"w{rng.randrange(pool)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Copies, near copies, shared passages, a very long text, and NULL, empty, wordless and repeated rows."""
    rng = random.Random(5)
    base, passage = words(rng, 300), words(rng, 60)
    texts = [base, base, base.replace("w1", "v1", 3), None, "", " \n\t", "one two three", "ONE two\nthree",
             words(rng, 30_000, 10**6), "é" * 150 + passage, passage + " ünd " + words(rng, 50), "x" * 500, "\x00 a \x1f b"]
    for _ in range(12):
        near = base.split(" ")
        for _ in range(rng.randrange(14)):
            near[rng.randrange(len(near))] = f"n{rng.randrange(99)}"
        texts.append(" ".join(near))
    texts += [words(rng, rng.randrange(1, 90)) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate(texts)]
    return rows + [rows[0], rows[3], (None, base), (None, None), (None, words(rng, 40))]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", None, None) for i, t in rows], SCHEMA).repartition(3)


def clashing(docs):
    """Extra columns named like the operators' own."""
    return docs.select("*", *[F.lit(1).alias(c) for c in (
        "text_key", "size", "start", "n_tokens", "score", "component", "window", "bucket", "kept", "ordinal")])


def shingles(text):
    found = (text or "").encode().lower().split()
    return set(zip(*(found[i:] for i in range(5)))) if len(found) >= 5 else {tuple(found)} if found else set()


def test_near_duplicates(spark, corpus):
    sets = [shingles(t) for _, t in corpus]
    parent = list(range(len(sets)))

    def find(i):
        return i if parent[i] == i else find(parent[i])

    for i, j in itertools.combinations(range(len(sets)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            parent[find(i)] = find(j)
    groups = collections.defaultdict(list)
    for i in range(len(sets)):
        groups[find(i)].append(corpus[i][0])
    want = collections.Counter(
        (doc_id, len(sets[i]), min((d for d in groups[find(i)] if d is not None), default=None))
        for i, (doc_id, _) in enumerate(corpus))
    docs = clashing(frame(spark, corpus))
    for tree_shingles in (3_000_000, 700):  # small trees put a group into several blocks
        got = near_duplicates.join_similar(docs, text_per_bucket=50_000, tree_shingles=tree_shingles).collect()
        assert collections.Counter(map(tuple, got)) == want
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    wordless = {(doc_id, text or "") for (doc_id, text), s in zip(corpus, sets) if not s}
    assert kept.count() == len({find(i) for i, s in enumerate(sets) if s}) + len(wordless)


def test_links_of_random_sets():
    rng = random.Random(1)
    for _ in range(200):
        sets = [set(rng.sample(range(15), rng.randint(1, 15))) for _ in range(rng.randint(1, 12))]
        linked = {frozenset(p) for p in itertools.combinations(range(len(sets)), 2)
                  if 100 * len(sets[p[0]] & sets[p[1]]) >= 80 * len(sets[p[0]] | sets[p[1]])}
        found = similar_links([np.array(sorted(s), np.uint64) for s in sets])
        assert {frozenset(p) for p in found} <= linked
        reach = {frozenset({i}) for i in range(len(sets))}
        for links in (found, linked):
            parts = [{i} for i in range(len(sets))]
            for a, b in map(tuple, links):
                one, two = (next(p for p in parts if x in p) for x in (a, b))
                if one is not two:
                    parts.remove(two)
                    one |= two
            reach = parts if links is found else reach
        assert sorted(map(sorted, reach)) == sorted(map(sorted, parts))


def test_large_group_of_edited_copies_is_joined_quickly():
    rng = np.random.default_rng(7)
    base, sets = np.arange(400), []
    for _ in range(1500):  # edited so much that about half of them are similar to no other
        edited = base.copy()
        for start in rng.integers(0, 395, rng.integers(1, 17)):
            edited[start:start + 5] = rng.integers(1000, 2**60, 5)
        sets.append(np.unique(edited))
    began = time.process_time()
    found = similar_links(sets)
    assert time.process_time() - began < 20
    # The links found join two parts each, so their number tells the number of parts.
    holds = np.zeros((len(sets), 400), np.float32)
    for i, s in enumerate(sets):
        holds[i, s[s < 400]] = 1
    shared, size = holds @ holds.T, np.array([len(s) for s in sets])
    linked = 100 * shared >= 80 * (size[:, None] + size - shared)
    np.fill_diagonal(linked, True)
    part = np.arange(len(sets))
    while True:
        least = np.where(linked, part, len(sets)).min(axis=1)
        if (least == part).all():
            break
        part = least
    assert len(found) == len(sets) - len(np.unique(part))


def test_repeated_strings(spark, corpus):
    depth = 64
    data = [(i, (t or "").encode()) for i, t in corpus]
    times = collections.Counter(b[s:s + depth] for _, b in data for s in range(len(b) - depth + 1))
    want = collections.Counter()
    for doc_id, b in data:
        gone = np.zeros(len(b) + 1, bool)
        for s in range(len(b) - depth + 1):
            if times[b[s:s + depth]] > 1:
                gone[s:s + depth] = True
        rest = bytes(c for c, g in zip(b, gone) if not g)
        want[doc_id, len(b), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()),
             hashlib.sha256(rest).hexdigest()] += 1
    docs = clashing(frame(spark, corpus))
    for crowd in (2000, 1):  # the second way compares strings of crowded anchors by their keys
        got = repeats.remove_repeats(docs, depth, text_per_bucket=50_000, contexts_per_bucket=5000, contexts_per_anchor=crowd)
        assert collections.Counter(map(tuple, got.collect())) == want
    assert repeats.without_repeats(docs, depth).columns == docs.columns


def test_repeated_starts_against_counting():
    rng = random.Random(2)
    for _ in range(60):
        parts = [bytes(rng.choices(b"ab", k=rng.randint(1, 300))) for _ in range(3)]
        text = b"".join(rng.choice(parts) for _ in range(6)) + bytes(100)
        starts = np.arange(len(text) - 99)
        times = collections.Counter(text[s:s + 100] for s in starts)
        assert repeated_starts(np.frombuffer(text, np.uint8), starts, 100).tolist() == [times[text[s:s + 100]] > 1 for s in starts]


def test_benchmark_leaks(spark):
    rng = random.Random(3)
    item, other = words(rng, 40), words(rng, 60).split(" ")
    changed = other[:30] + ["changed"] + other[31:]
    rows = [(1, words(rng, 90) + "\n" + item.upper() + " " + words(rng, 20)), (2, " ".join(changed)), (3, words(rng, 200)),
            (4, item[:60]), (5, None), (6, ""), (1, item), (None, item)]
    items = spark.createDataFrame([(7, item), (8, " ".join(other)), (9, None), (10, "too short"), (11, item)],
                                  "item_id long, text string")
    docs = clashing(frame(spark, rows))
    got = decontamination.find_leaks(docs, items).collect()
    assert collections.Counter((r["doc_id"], r["item_id"]) for r in got) == {(1, 7): 2, (2, 8): 1, (None, 7): 1}
    left = decontamination.without_leaks(docs, items)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {3, 4, 5, 6}
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0


def test_benchmark_leaks_with_changed_or_cut_ends(spark):
    rng = random.Random(9)
    opening = words(rng, 8)  # shared by a third of the items
    items = {i: ((opening + " " if i % 3 == 0 else "") + words(rng, rng.randrange(12, 50))).split(" ") for i in range(24)}
    items[24] = ("a b c d e f " * 4).split()
    texts = [" ".join(items[24][1:])]
    for item in items.values():
        for cut in range(1, len(item) // 4 + 2, 2):
            around, new = words(rng, 30), words(rng, cut)
            middle = rng.randrange(5, len(item) - 5)
            texts += [f"{around} {' '.join(item[:-cut])} {new} {around}", f"{around} {new} {' '.join(item[cut:])} {around}",
                      f"{around} {' '.join(item[:-cut])}", f"{' '.join(item[cut:])} {around}", " ".join(item[cut:-1]),
                      f"{around} {' '.join(item[:middle])} {new} {' '.join(item[middle:])} {around}"]
    held = {i: set(zip(*(item[k:] for k in range(5)))) for i, item in items.items()}
    times = collections.Counter(s for shingles_ in held.values() for s in shingles_)
    want = {}
    for doc_id, text in enumerate(texts):
        found = text.split(" ")
        known = set(zip(*(found[k:] for k in range(5))))
        for i, item in items.items():
            for start in range(1 - len(item), len(found)) if known & held[i] else ():
                window = found[max(start, 0):start + len(item)]
                inside = set(zip(*(window[k:] for k in range(5))))
                similarity = sum(1 / times[s] for s in inside & held[i]) / (
                    sum(1 / times[s] for s in held[i]) + len(inside - held[i]))
                if similarity >= 0.8 - 1e-9:
                    best = (round(similarity, 9), -max(start, 0), len(window))
                    want[doc_id, i] = max(want.get((doc_id, i), best), best)
    rows = spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id long, text string")
    got = decontamination.find_leaks(frame(spark, list(enumerate(texts))), rows).collect()
    assert len(want) > 200
    assert {(r["doc_id"], r["item_id"]) for r in got} == set(want)
    assert {(r["doc_id"], r["item_id"]): (round(r["similarity"], 9), -r["start_word"], r["n_words"]) for r in got} == want


def test_token_files(spark, corpus):
    got = tokens.read_token_files(tokens.write_token_files(
        clashing(frame(spark, corpus)), common.new_folder(spark, "tokens"), tokens.tokenizer_path()))
    encoder, start, want = tokens.Encoder(tokens.tokenizer_path()).tokenizer, 0, []
    for doc_id, text in sorted(corpus, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == want


def test_word_cache_gives_the_tokenizers_ids():
    texts = ["İstanbul ŉa ſ \x1c a\x1cb \xa0x don't ,'s <|endoftext|> a<|startoftext|>b क़ é Å ﬁ ΑΣ Σ. .. ., 123. a1,", ",", ""]
    for cache in (3, 10_000):
        encoder = tokens.Encoder(tokens.tokenizer_path(), cache)
        for text, packed in zip(texts, encoder.encode(texts)):
            assert np.frombuffer(packed, encoder.dtype).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_packing(spark):
    rng = random.Random(4)
    for _ in range(60):
        counts = [rng.randint(0, 5) for _ in range(rng.randint(0, 6))] + [1]
        n = rng.randint(1, 4)

        def padded(lengths):
            return sum(c * min(b for b in lengths if b > i) for i, c in enumerate(counts) if c)

        best = min(padded((*cut, len(counts))) for k in range(min(n, len(counts)))
                   for cut in itertools.combinations(range(1, len(counts)), k))
        assert padded(packing.best_lengths(counts, n)) == best
    lengths = [(1, 5), (2, 100), (2, 100), (3, None), (4, 0), (None, 33)]
    df = spark.createDataFrame(lengths, "doc_id long, n_tokens long").withColumn("batch", F.lit("x"))
    rows = packing.pack(df, max_length=32, step=8, n_buckets=3, batch_tokens=64).collect()
    total = collections.Counter()
    for r in rows:
        total[r["doc_id"]] += r["length"]
        assert r["length"] <= r["padded_length"] <= 32
    assert total == {1: 5, 2: 200, 3: 0, 4: 0, None: 33}
    places = collections.Counter((r["padded_length"], r["batch"], r["slot"]) for r in rows)
    assert max(places.values()) == 1 and all((s + 1) * p <= 64 for p, _, s in places)
    assert packing.pack(df.limit(0)).count() == 0


def test_shards(spark, corpus):
    docs = clashing(frame(spark, corpus))
    rows = sharding.plan_shards(docs, 3).collect()
    assert len(rows) == len(corpus)
    by_text, slots = collections.defaultdict(set), collections.defaultdict(list)
    for r in rows:
        by_text[r["text_crc32"]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.longest_first({"a": 5, "b": 4, "c": 3, "d": 3}, 2) == {"a": 0, "b": 1, "c": 1, "d": 0}
    assert sharding.plan_shards(docs.limit(0), 3).count() == 0


def test_shard_files(spark, corpus, tmp_path):
    docs = frame(spark, corpus)
    plan = common.written(sharding.plan_shards(docs, 3), "plan")
    sharding.write_shards(docs, plan, str(tmp_path / "shards"))
    got = collections.Counter((r["doc_id"], r["text"]) for r in spark.read.parquet(str(tmp_path / "shards")).collect())
    assert got == collections.Counter((i, t or "") for i, t in corpus)


def test_toxicity(spark):
    rng = random.Random(6)
    bad = ["zorb", "quib", "flarn"]  # made-up stand-ins for abuse

    def text(toxic):
        found = words(rng, rng.randrange(20, 80), 300).split(" ")
        return " ".join(found + rng.choices(bad, k=3) + found[:5]) if toxic else " ".join(found)

    truth = {i: i % 8 == 0 for i in range(1200)}
    docs = frame(spark, [(i, text(t)) for i, t in truth.items()] + [(None, None), (5000, "")])
    labels = spark.createDataFrame([(i, int(t)) for i, t in truth.items() if i % 2 == 0] + [(2, None), (None, 1)],
                                   "doc_id long, toxic int")
    model = toxicity.train_from_labels(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_texts(docs, model).collect()}
    right = [(scores[i] >= toxicity.THRESHOLD) == t for i, t in truth.items() if zlib.crc32(str(i).encode()) % 3 == 1]
    assert np.mean(right) > 0.98 and scores[5000] == scores[None] < toxicity.THRESHOLD
    kept = toxicity.keep_clean(clashing(docs), model)
    assert kept.columns == clashing(docs).columns and {None, 5000} <= {r["doc_id"] for r in kept.collect()}
    untrained = toxicity.train_from_labels(docs, labels.limit(0))
    assert {r["score"] for r in toxicity.score_texts(docs, untrained).collect()} == {0.0}


def test_quality_counts():
    rng = random.Random(7)
    line = words(rng, 9)
    for text in ["", "\n \n", line, f"{line}\n{line}\n  {line}\n\n{words(rng, 30)} é# <b>", "a " * 40]:
        found = text.encode().split()
        windows = collections.Counter(tuple(found[i:i + 8]) for i in range(len(found) - 7))
        repeated = {i + k for i in range(len(found) - 7) if windows[tuple(found[i:i + 8])] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert quality.text_counts(text)[:5] == [
            len(found), sum(len(w.decode()) for w in found), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated)]


def test_quality_learns_which_rules_are_right(spark, corpus):
    rng = np.random.default_rng(8)
    good = rng.random(20_000) < 0.8
    right = np.array([0.95, 0.9, 0.85, 0.6])
    votes = np.where(rng.random((20_000, 4)) < right, 1, -1) * np.where(good, 1, -1)[:, None]
    votes[rng.random(votes.shape) < 0.1] = 0
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    assert ((quality.posteriors(patterns, counts) >= 0.5)[which.ravel()] == good).mean() > 0.93
    rows = quality.judge_quality(clashing(frame(spark, corpus))).collect()
    assert len(rows) == len(corpus) and not any(r["kept"] for r in rows if r["base_failed"])
    assert quality.judge_quality(frame(spark, []).limit(0)).count() == 0


def test_url_verdicts(spark):
    canonical = '<head><LINK href="{}" rel=canonical></head>'
    pages = [(1, "https://bad.org/x", ""), (2, "http://mirror.io/a?b#c", canonical.format("https://bad.org/x")),
             (3, "http://mirror.io/b", '<meta http-equiv="refresh" content="0; url=/a?b">'), (4, None, None), (5, "no url", "x"),
             (6, "HTTP://Good.MIRROR.io/ok/1", canonical.format("https://bad.org/x")), (7, "http://alone.io", None),
             (1, "https://bad.org/x", ""), (8, "https://c.io/", canonical.format("//bad.org/x"))]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("host", F.lit(1))
    rules = [("bad.org", "/", "block"), ("mirror.io", "/ok/", "allow")]
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judge_pages(df, rules[:1]).collect()}
    assert got == {1: ("bad.org", "/x", "bad.org/", "block"), 2: ("mirror.io", "/a", None, "block"),
                   3: ("mirror.io", "/b", None, "block"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
                   6: ("good.mirror.io", "/ok/1", None, "block"), 7: ("alone.io", "", None, "allow"), 8: ("c.io", "/", None, "block")}
    allowed = {r["page_id"]: r["verdict"] for r in urls.judge_pages(df, rules).collect()}
    assert allowed == {1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "allow", 6: "allow", 7: "allow", 8: "allow"}


def test_url_verdicts_hold_for_all_spellings(spark):
    pages = [(1, "http://a.io/x/"), (2, "https://A.io:443/x?utm_source=feed#top"), (3, "https://a.io/x?page=2"),
             (4, "https://a.io/x?utm_source=feed&page=2"), (5, "http://b.io/en"), (6, "https://b.io/en/"), (7, "http://b.io/de"),
             (8, None), (9, "no url")]
    df = spark.createDataFrame([(*p, "") for p in pages], "page_id long, url string, html string")
    moved = spark.createDataFrame([("https://a.io/x", "https://bad.org/"), ("http://a.io/x?page=2", "https://bad.org/2")],
                                  "from_url string, to_url string")
    rules = [("bad.org", "/2", "allow"), ("bad.org", "/", "block"), ("b.io", "/en/", "block")]
    got = {r["page_id"]: (r["verdict"], r["component"]) for r in urls.judge_pages(df, rules, moved).collect()}
    assert {i: v for i, (v, _) in got.items()} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "block", 6: "block",
                                                   7: "allow", 8: "allow", 9: "allow"}
    assert got[3][1] == got[4][1] == "http://a.io/x?page=2" and got[7][1] is got[8][1] is got[9][1] is None


def test_links_with_entities(spark):
    targets = ["https://bad.org/x?a=1&amp;b=2", "https://bad.org/x?a=1&#38;b=2#top", "https:&#x2F;&#47;bad.org/x?a&#x3d;1&#x26;b=2",
               "https://bad.org/x?a=1&b=2", "https://bad.org/x?a=1&amp;amp;b=2"]
    pages = [(i, f"http://m.io/{i}", f'<link rel="canonical" href="{to}">') for i, to in enumerate(targets)]
    pages.append((9, "http://m.io/9", '<meta http-equiv="refresh" content="0; url=/x?a=1&amp;b=2">'))
    got = {r["a"][-1]: r["b"] for r in urls.page_links(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {**{str(i): "https://bad.org/x?a=1&b=2" for i in range(4)}, "4": "https://bad.org/x?a=1&amp;b=2",
                   "9": "http://m.io/x?a=1&b=2"}


def test_components_of_a_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (500, 500), (None, 3)]
    got = {r["node"]: r["component"] for r in common.connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 500: 500}


def test_conversations_read_back(spark):
    # Made-up turns that imitate control marks.
    turns = [(1, 0, "user", "a <turn>\\b"), (1, 1, "user", "</turn>\\l"), (1, 2, "assistant", "x\\"), (1, 3, "assistant", None),
             (1, 3, None, "<more>"), (2, None, "system", ""), (2, 5, "assistant", "é<text>"), (None, 1, "user", "z"),
             (1, 2, "assistant", "x\\")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("start", F.lit(1))
    rows = chat.format_conversations(df).select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
                                                chat.read_loss_text(F.col("formatted"), F.col("loss")).alias("loss")).collect()
    got = {r["conv_id"]: ([tuple(t) for t in r["turns"]], r["loss"]) for r in rows}
    for conv_id in (1, 2, None):
        own = sorted(((t if t is not None else -1, r or "", x or "") for c, t, r, x in turns if c == conv_id))
        own = sorted(own, key=lambda t: t[0])
        assert got[conv_id] == ([t[1:] for t in own], "".join(t[2] for t in own if t[1] == "assistant"))


def test_pipeline_keeps_columns_and_takes_effect(spark, odd):
    docs = common.table(spark, odd, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = common.written(stage(spark, docs, odd), "stage")
        if name != "packing":
            assert docs.columns == columns and 0 < docs.count() < before, name
            before = docs.count()
    empty = common.table(spark, odd, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = common.written(stage(spark, empty, odd), "stage")
    assert empty.count() == 0
