"""Decontamination, fill-in-the-middle and importance sampling against brute force on made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from postlens.llm import decontamination, fill_in_middle, importance_sampling, jobs

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", " \n\t ", "a", "!?", "\n\n", "x\n", "<P>one\ntwo", "é" * 300, "日本語\n𝐛𝐨𝐛 İ\nend", "word " * 3000, "<\nS>\n<\n"]


def words_of(text):
    return WORD.findall((text or "").translate(FOLD))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def benchmark_texts():
    draw = random.Random(3)
    long = [" ".join(draw.choices([f"q{i}é" for i in range(60)], k=draw.randint(11, 40))) for _ in range(8)]
    return [*long, long[0], "Just four words, really", "rare", "", None, "..."]


@pytest.fixture(scope="module")
def texts(benchmark_texts):
    draw = random.Random(4)
    made = []
    for i in range(60):
        own = [draw.choice(["ab", "cd.", "Éf", "just", "four", "words", "q1é"]) for _ in range(draw.randint(1, 90))]
        if i % 3 == 0:  # a piece of an item, in other case and with other marks between the words
            item = draw.choice(benchmark_texts[:8]).split()
            at = draw.randrange(len(item) - 9)
            own[len(own) // 2:0] = [x.upper().replace("É", "é") + draw.choice(["", ",", " -"]) for x in item[at:at + draw.randint(8, 14)]]
        if i % 10 == 0:
            own += ["just  FOUR words\nreally", "rare"]
        made.append(draw.choice([" ", "\n"]).join(own))
    return [*made, made[0], *ODD]


@pytest.fixture(scope="module")
def tables(spark, texts, benchmark_texts, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    # Columns with names that the operators use themselves.
    rows = [(i, x, [i], i) for i, x in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, runs array<int>, draw1 long").repartition(5).write.parquet(f"{root}/documents.parquet")
    items = [(i if i != 3 else None, x) for i, x in enumerate(benchmark_texts)] + [(5, benchmark_texts[6])]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, items


def hits_of(text, items):
    own, hit, found = words_of(text), set(), set()
    for item, other in items:
        other = words_of(other)
        size = min(10, len(other))
        windows = {tuple(other[i:i + size]) for i in range(len(other) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item)
    return own, hit, sorted(str(x) for x in found if x is not None)


def test_benchmark_words_equal_brute_force(spark, tables, texts):
    root, items = tables
    got = {x.doc_id: x for x in jobs.find_benchmark_texts(spark, root).collect()}
    assert len(got) == len(texts)
    assert sum(x.contaminated for x in got.values()) > 15
    for i, text in enumerate(texts):
        own, hit, found = hits_of(text, items)
        assert tuple(got[i]) == (i, len(own), len(hit), len(found), sha256(",".join(found)), bool(hit))


def test_benchmark_words_are_removed(spark, tables, texts):
    root, items = tables
    docs, benchmark = (spark.read.parquet(f"{root}/{x}.parquet") for x in ("documents", "benchmark"))
    cut = decontamination.remove_benchmark_texts(docs, benchmark)
    assert cut.columns == docs.columns
    rows = {x.doc_id: x for x in cut.collect()}
    clean = set()
    for i, text in enumerate(texts):
        own, hit, _ = hits_of(text, items)
        assert words_of(rows[i].text) == [x for k, x in enumerate(own) if k not in hit] and rows[i].runs == [i]
        if not hit:
            clean.add(i)
            assert rows[i].text == text
    kept = decontamination.remove_benchmark_texts(docs, benchmark, whole_documents=True)
    assert {x.doc_id for x in kept.collect()} == clean


def test_a_benchmark_of_several_sets_and_long_texts(spark, tables, texts, monkeypatch):
    root, _ = tables
    docs, benchmark = (spark.read.parquet(f"{root}/{x}.parquet") for x in ("documents", "benchmark"))
    whole = decontamination.find_benchmark_texts(docs, benchmark)
    monkeypatch.setattr(decontamination, "SET_BYTES", 500)
    parts = decontamination.find_benchmark_texts(docs, benchmark)
    assert sorted(map(tuple, parts.collect())) == sorted(map(tuple, whole.collect()))
    # A text of several parts, whose passage lies across a border between them.
    passage = " ".join(f"p{i}" for i in range(12))
    filler = "w " * (decontamination.SLICE_BYTES // 2 - 8)
    long = spark.createDataFrame([(1, filler + passage + " " + filler + passage), (2, "w" * (9 << 20) + " " + passage)], "doc_id long, text string")
    item = spark.createDataFrame([("a", passage)], "item_id string, text string")
    got = sorted(map(tuple, decontamination.find_benchmark_texts(long, item).collect()))
    assert got == [(1, 2 * (filler.count("w") + 12), 24, ["a"]), (2, 13, 12, ["a"])]
    cut = decontamination.remove_benchmark_texts(long, item).orderBy("doc_id").first()
    assert cut.text == filler + " " + filler
    # The long text as an item: all its windows count.
    assert decontamination.find_benchmark_texts(item.select(F.lit(7).alias("doc_id"), "text"), long.withColumnRenamed("doc_id", "item_id")).first().n_hit == 12


def fill_by_hand(doc_id, text, units):
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h1, h2, _, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    text = text or ""
    parts = re.findall(units, text, re.S)
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")):
        return len(parts), "plain", None, None, text
    low, high = sorted((h1 % (len(parts) + 1), h2 % (len(parts) + 1)))
    prefix, middle, suffix = "".join(parts[:low]), "".join(parts[low:high]), "".join(parts[high:])
    form, out = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h4 % 100 < 50 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return len(parts), form, len(prefix), len(middle), out


def test_lines_are_moved_and_moved_back(spark, tables, texts):
    got = {x.doc_id: x for x in jobs.fill_in_middle_lines(spark, tables[0]).collect()}
    assert {x.form for x in got.values()} == {"plain", "psm", "spm"}
    for i, text in enumerate(texts):
        *measures, out = fill_by_hand(i, text, r"[^\n]*\n|[^\n]+")
        assert tuple(got[i]) == (i, *measures, sha256(out), sha256(text or ""))


def test_characters_are_moved(spark, tables, texts):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet")
    made = fill_in_middle.fill_in_middle(docs, "characters").withColumn("back", fill_in_middle.restored_text())
    for row in made.collect():
        *measures, out = fill_by_hand(row.doc_id, texts[row.doc_id], r".")
        assert tuple(row) == (row.doc_id, out, *measures, texts[row.doc_id] or "")
    assert {x.form for x in fill_in_middle.fill_in_middle(docs, percent=0).collect()} == {"plain"}


def features_of(text):
    own = words_of(text)
    return [crc32(" ".join(own[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(own) - n + 1)]


def test_documents_are_drawn_by_likeness(spark, tables, texts):
    root, items = tables
    source, target = (Counter(x for text in own for x in features_of(text)) for own in (texts, [x for _, x in items]))
    all_source, all_target = source.total(), target.total()
    want = {}
    for i, text in enumerate(texts):
        own = features_of(text)
        weight = sum(math.floor(1000 * math.log((target[x] + 1) * (all_source + 10000) / ((source[x] + 1) * (all_target + 10000)))) for x in own)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        want[i] = len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    order = sorted((i for i in want if len(words_of(texts[i])) >= 20), key=lambda i: (-want[i][2], i))
    ranks = {i: n + 1 for n, i in enumerate(order[:5 * len(order) // 100])}
    got = jobs.sample_like_benchmark(spark, root).collect()
    assert ranks and sorted(map(tuple, got)) == sorted((i, *x, ranks.get(i)) for i, x in want.items())


def test_hashes_go_on_across_blocks():
    text = "one two " + "x" * (1 << 20) + " three " + "y z " * (1 << 18) + "end"
    got = [list(sum(x, [])) for x in zip(*importance_sampling.feature_hashes(text))]
    own = text.split()
    assert got == [[crc32(" ".join(own[i:i + n]).encode()) for i in range(len(own) - n + 1)] for n in (1, 2, 3)]


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{x} long, text string") for x in ("doc_id", "item_id"))
    some = spark.createDataFrame([(None, "one two three"), (1, None)], "doc_id long, text string")
    for result in (decontamination.find_benchmark_texts(docs, items), decontamination.remove_benchmark_texts(docs, items),
                   fill_in_middle.fill_in_middle(docs), importance_sampling.sample_like_target(docs, items)):
        assert result.collect() == []
    found = decontamination.find_benchmark_texts(some, items).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 0, 0, []), (None, 3, 0, [])]
    assert sorted(x.n_features for x in importance_sampling.sample_like_target(some, items).collect()) == [0, 6]
