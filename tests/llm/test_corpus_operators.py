"""Corpus operators against brute force on small made-up rows, odd ones included."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from postlens.llm import bpe, host_quality, jaccard_join, language_id, main_text, nearest_vectors, packing, page_nodes, private_data, repeated_passages, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "a", "!?", "<|endoftext|> x'll  y\n\n z", "é" * 300, "word " * 3000, "日本語 text\x1cend"]


def tokenizer(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 5))) for _ in range(400)]
    made = [" ".join(draw.choices(words, k=draw.randint(1, 150))) for _ in range(60)]
    passage = " ".join(draw.choices(words, k=45))
    for i in range(0, 60, 5):
        made[i] += "\n" + passage + " " + draw.choice(words)
    near = made[7].split() + draw.choices(words, k=100)
    for _ in range(12):  # copies of one text, each changed a little
        copy = list(near)
        copy[draw.randrange(len(copy))] = draw.choice(words)
        made.append(" ".join(copy))
    return [*made, made[3], made[3].upper(), *ODD]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns with names that the operators use themselves.
    rows = [(i, x, "en" if i % 2 else None, f"host{i % 3}", i) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, starts long").repartition(4)


def by_id(frame, key="doc_id"):
    rows = frame.collect()
    assert len({x[key] for x in rows}) == len(rows)
    return {x[key]: x for x in rows}


def test_encoding_equals_the_library_and_decodes_back(docs, texts):
    path, library = tokenizer("byte_bpe_50k.json")
    got = by_id(bpe.encode_documents(docs, path, decode=True))
    for i, text in enumerate(texts):
        assert np.frombuffer(got[i].token_ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert got[i].decoded == (text or "")
    assert by_id(bpe.decode_documents(bpe.encode_documents(docs, path), path))[0].text == texts[0]


def test_every_prefix_is_counted(texts):
    path, library = tokenizer("byte_bpe_50k.json")
    counter = token_counts.PrefixCounter(path)
    for text in [*texts[:5], *(x for x in ODD if x and len(x) < 400)]:
        prefixes = library.encode_batch([text[:i] for i in range(1, len(text) + 1)], add_special_tokens=False)
        assert counter.counts(text).tolist() == [len(x.ids) for x in prefixes]


def test_token_budget(docs, texts):
    path, library = tokenizer("byte_bpe_50k.json")
    for i, row in by_id(token_counts.count_tokens(docs, path, 50)).items():
        tokens = len(library.encode(texts[i] or "", add_special_tokens=False).ids)
        assert (row.n_tokens, row.over_limit) == (tokens, tokens > 50)


def test_packing_is_gapless_and_complete(spark, docs, texts):
    path, library = tokenizer("word_bpe_49k.json")
    draw = random.Random(7)
    # Letters that change their form or bring marks of their own in lower case, with marks behind them.
    odd = ["BİTTİ.", "BİTTİ, ΑΣ. ΑΣ,", *("".join(draw.choices("abZ.,. \n\t'éİßΣσ\u0307\u0301ñ日\x1c\u2003", k=30)) for _ in range(300))]
    texts = [*texts, *odd]
    docs = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(len(texts) - len(odd) + i, x) for i, x in enumerate(odd)], "doc_id long, text string"))
    rows = packing.pack_documents(docs, path, capacity=512).collect()
    want = []
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want += [(i, piece, start, len(ids[start:start + 512]), zlib.crc32(ids[start:start + 512].tobytes())) for piece, start in enumerate(range(0, len(ids), 512))]
    assert sorted(x[:5] for x in map(tuple, rows)) == want
    places = {}
    for row in rows:
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in places.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(parts), sorted(parts)[1:]))
        assert min(parts)[0] == 0 and sum(n for _, n in parts) <= 512
    assert len(places) <= 1.1 * math.ceil(sum(x.length for x in rows) / 512)


def test_long_texts_are_encoded_in_blocks(monkeypatch):
    path, library = tokenizer("word_bpe_49k.json")
    monkeypatch.setattr(packing, "SLICE_BYTES", 40)
    text = "One, two. " * 30 + "x" * 200 + " end."
    ids, borders = packing.WordIds(path).encode(pa.array([text]))
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids and borders.tolist() == [0, len(ids)]


def test_new_words_reach_the_tokenizer_together(monkeypatch):
    path, library = tokenizer("word_bpe_49k.json")
    for module in (bpe, packing):
        monkeypatch.setattr(module, "REMEMBERED_WORDS", 50, raising=False)
    encoder, calls = packing.WordIds(path), []

    class Counted:
        def encode_batch_fast(self, words, **options):
            calls.append(len(words))
            return library.encode_batch_fast(words, **options)

    encoder.tokenizer = Counted()
    for text in ("".join(f" {x}{i}" for i in range(200)) for x in ("day", "día", "day")):
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(calls) <= 3


def test_words_of_small_letters_get_the_ids_of_the_tokenizer():
    path, library = tokenizer("word_bpe_49k.json")
    letters = [chr(x) for x in range(0x61, 0x460) if re.match(packing.SMALL_WORD, chr(x))]
    draw = random.Random(9)
    words = [*letters, *("".join(draw.choices(letters, k=draw.randint(1, 9))) + draw.choice(["", ".", ",", ".,", "'s"]) for _ in range(3000))]
    ids, borders = packing.WordIds(path).encode(pa.array(words))
    assert [ids[a:b].tolist() for a, b in zip(borders, borders[1:])] == [library.encode(x, add_special_tokens=False).ids for x in words]


def test_groups_of_near_duplicates(docs, texts):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in texts:
        words = WORD.findall((text or "").translate(fold))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if x == high else x for x in group]
    got = by_id(jaccard_join.near_duplicate_groups(docs))
    assert [(got[i].component_id, got[i].n_shingles) for i in range(len(sets))] == [(g, len(s)) for g, s in zip(group, sets)]


def test_repeated_passages_are_cut(docs, texts):
    words = [WORD.findall(x or "") for x in texts]
    counts = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    got = by_id(repeated_passages.remove_repeated_passages(docs, 35))
    for i, own in enumerate(words):
        gone = {k for at in range(len(own) - 34) if counts[tuple(own[at:at + 35])] > 1 for k in range(at, at + 35)}
        assert (got[i].passage_words, got[i].passage_words_removed) == (len(own), len(gone))
        assert WORD.findall(got[i].text or "") == [x for k, x in enumerate(own) if k not in gone]
        assert got[i].starts == i


def test_quality_measures_and_hosts(spark, docs, texts):
    odd = ["one # two\nthree|\n\n one # two\none # two\n \nthree|\n<b>", "\n\n", " ".join("abcdefghijkl" * 2) + " end", " ".join("abcdefgh" * 9), "x " * 19]
    texts = [*texts, *odd]
    docs = docs.select("doc_id", "text", "source").unionByName(
        spark.createDataFrame([(len(texts) - len(odd) + i, x, None) for i, x in enumerate(odd)], "doc_id long, text string, source string"))
    got = by_id(host_quality.judge_documents(docs))
    for i, text in enumerate(texts):
        own = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(own[at:at + 8]) for at in range(len(own) - 7)]
        counts = Counter(windows)
        repeated = {k for at, x in enumerate(windows) if counts[x] > 1 for k in range(at, at + 8)}
        failed = len(own) < 20 or 100 * len(repeated) > 30 * len(own)
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words, got[i].base_failed) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)
        assert got[i].base_failed or got[i].kept
    kept = host_quality.keep_good_documents(docs).collect()
    assert Counter(map(tuple, kept)) == Counter(tuple(x) for x in docs.collect() if got[x.doc_id].kept)
    rows = [(h, h == "bad" and i % 10 > 0) for h in ("bad", "good", "fine") for i in range(100)] + [("new", True)]
    verdicts = by_id(host_quality.host_verdicts(spark.createDataFrame(rows, "host string, rule_failed boolean")), "host")
    assert [x for x, y in sorted(verdicts.items()) if not y.host_kept] == ["bad"]


def test_private_data_with_disguises():
    # Made-up addresses and numbers.
    text = "Mail ann.b@mail.example.com or joe (at) example (dot) org, 10.0.0.255, ４４.1.2.3, +1 (988) 555-2485."
    found = [(kind, text[a:b], disguised) for kind, a, b, disguised in private_data.find_spans(text)]
    assert found == [("email", "ann.b@mail.example.com", False), ("email", "joe (at) example (dot) org", True),
                     ("ip", "10.0.0.255", False), ("ip", "４４.1.2.3", True), ("phone", "+1 (988) 555-2485", False)]
    spoken = "call plus one five five five zero one two three four five six now"
    assert [spoken[a:b] for _, a, b, _ in private_data.find_spans(spoken)] == [spoken[5:-4]]
    assert private_data.redact("x a@b.cd y") == "x [email] y" and private_data.redact(None) is None


@pytest.mark.parametrize("kind, hidden", [
    # Made-up addresses and numbers.
    ("email", "bob@example dot com"), ("email", "bob [at] example dot com"), ("email", "bob at example [dot] com"),
    ("email", "jоhn.smith@example.com"), ("phone", "+44 7700 900 one two three"), ("phone", "+1 nine 8 eight 5 five 5 two 4 eight 5"),
    ("phone", "plus 44, 7700, nine zero zero, one two three"), ("ip", "one nine two dot 168 dot 0 dot one"),
    ("email", "𝐛𝐨𝐛@example.com"), ("email", "bob at mail dot example dot org"), ("email", "bob_at_example_dot_com"),
    ("email", "bob-at-example-dot-co-dot-uk"), ("phone", "+٤٤ ٧٧٠٠ ٩٠٠ ١٢٣")])
def test_each_disguise_counts_by_itself(kind, hidden):
    text = f"Write: {hidden}; thanks"
    assert (kind, 7, 7 + len(hidden), True) in private_data.find_spans(text)
    assert private_data.redact(text) == f"Write: [{kind}]; thanks"


def test_plain_words_are_no_disguise():
    for text in ("One of two is available at example.com, the dot product at 5 or one more.", "We look at example dot product here.",
                 "Meet at noon dot then go.", "Look_at_example_dot_product(x)", "Área 10² at ½ dot ٣"):
        assert private_data.find_spans(text) == []


def test_plain_spans_equal_simple_patterns():
    # Made-up text of pieces that are close to addresses and numbers.
    draw = random.Random(6)
    pieces = ["a.b", "@", "x-1", ".", "com", "10", "256", "0.0", "+", "4111 1111 1111 1111", "-", " ", "(555)", "1234567", "é", "%", "\n", "_", "00012"]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in found.split(".")),
                "card": 14 <= len(digits) <= 19 and private_data.passes_luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]

    for _ in range(3000):
        text = "".join(draw.choices(pieces, k=25))
        want = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert private_data.find_plain(text) == sorted(want, key=lambda x: (x[1], private_data.KINDS.index(x[0])))


def test_languages_are_told_apart(spark):
    draw = random.Random(2)
    words = {"aa": "the of and thing with water house", "bb": "der und nicht wasser haus mit ein"}
    rows = [(i, " ".join(draw.choices(words[lang].split(), k=30)), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    dictionaries = language_id.learn_dictionaries(labelled.where("doc_id < 50"))
    got = by_id(language_id.identify_languages(labelled, dictionaries))
    assert all(got[i].lang_pred == lang for i, _, lang in rows if i >= 50)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    assert {x.lang_pred for x in language_id.identify_languages(odd, dictionaries).collect()} == {"und"}


def test_languages_with_little_text_or_many_copies_leave_the_others_whole(spark):
    # Made-up languages: "cc" has one short text, "bb" texts with more copies than are sampled.
    draw = random.Random(4)
    words = {lang: ["".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(300)]
             for lang, letters in (("aa", "aeiklmnst"), ("bb", "aeghorstu"))}
    text = {lang: [" ".join(draw.choices(x, k=60)) for _ in range(120)] for lang, x in words.items()}
    rows = [(x, lang) for lang, own in text.items() for x in own[:80]] + [("kurz und gut, so so", "cc")]
    dictionaries = language_id.learn_dictionaries(spark.createDataFrame(rows, "text string, lang string"))
    copied = language_id.learn_dictionaries(spark.createDataFrame(rows + [(x, "bb") for x in text["bb"][:20] for _ in range(250)], "text string, lang string"))
    assert copied == dictionaries and len(dictionaries["aa"]) == len(dictionaries["bb"]) == language_id.DICTIONARY_BYTES
    compressors = language_id.Compressors(dictionaries)
    assert all(compressors.predict(x)[0] == lang for lang, own in text.items() for x in own[80:])
    # A language with a tenth of the text still wins its own texts.
    compressors = language_id.Compressors(dictionaries | {"bb": dictionaries["bb"][-1600:]})
    assert sum(compressors.predict(x)[0] == lang for lang, own in text.items() for x in own[80:]) >= 76


def test_languages_are_learned_from_anywhere_in_a_text(spark):
    # Every made-up text opens with the same long notice.
    notice = "same notice for all readers " * 40
    rows = [(notice + f"{word}{i} " * 300, lang) for lang, word in (("aa", "wasser"), ("bb", "lumi")) for i in range(30)]
    dictionaries = language_id.learn_dictionaries(spark.createDataFrame(rows, "text string, lang string"))
    assert dictionaries["aa"].count(b"wasser") > 100 and dictionaries["bb"].count(b"lumi") > 100


def test_passages_of_a_long_text(monkeypatch):
    draw = random.Random(3)
    texts = pa.array([" ".join(draw.choices("abcdefghij", k=900)), None, "a b " * 100])
    whole = repeated_passages.Windows(texts, 35)
    monkeypatch.setattr(repeated_passages, "WINDOW_BLOCK", 7)
    blocks = repeated_passages.Windows(texts, 35)
    assert (whole.anchor_at == blocks.anchor_at).all() and (whole.anchors == blocks.anchors).all() and len(whole.at) == 866 + 166


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(300, 8)).round(1)
    vectors[100:200] = vectors[100]  # many equal vectors, so many ties
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)] + [(900, None), (950, [float("nan")] * 8), (1000, [None] * 8)]
    got = nearest_vectors.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 50, 5)
    whole = np.floor(vectors * 256).astype(int)
    want = []
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ x), i) for i, x in enumerate(whole) if i != q)[:5]
        want += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_main_text_of_pages(spark):
    page = ('<html><head><title>t</title><script>var a="<p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>'
            '<div class="ad">Buy now.</div><article><h1>Title &amp; more</h1><p>First  long paragraph, with words enough to read.<br>'
            '<p>Second paragraph, which also says a thing or two about it.</p></article><div class="comments"><p>Nice one!</p></div>'
            "<footer>&copy; someone</footer></body></html>")
    pages = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, "u", "")], "page_id long, url string, html string")
    got = by_id(main_text.extract_main_text(pages, main_text.train_text_model(pages)), "page_id")
    assert got[1].text.split("\n") == ["Title & more", "First long paragraph, with words enough to read.",
                                       "Second paragraph, which also says a thing or two about it."]
    assert got[2].text == got[3].text == ""


@pytest.mark.parametrize("html", [
    "<html><head><title>t</title><body><p>Shown</p>", "<head><title>t</title><p>Shown", "<head><title>t</title>Shown",
    "<head><noscript><img src=x></noscript><style>p {}</style></head><body>Shown"])
def test_pages_may_leave_out_the_end_of_the_head(html):
    assert [text for _, text in page_nodes.Page(html).runs] == ["Shown"]


def test_pipeline_tells_rows_with_equal_or_missing_ids_apart(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(500)]
    good = [" ".join(draw.sample(words, 60)) for _ in range(4)]
    rows = [(1, good[0], "h"), (1, good[0], "h"), (2, good[0], "h"), (3, good[1], "h"), (3, "short", "h"),
            (None, good[2], "h"), (None, good[3], "h"), (None, "brief", "h"), (9, good[3], "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_low_quality(spark, docs, "")
    assert Counter(map(tuple, kept.collect())) == Counter(x for x in rows if len(x[1]) > 5)
    single = corpus_pipeline.drop_near_duplicates(spark, kept, "")
    want = Counter([rows[0], rows[3], rows[5], rows[8]])
    assert Counter(map(tuple, single.collect())) == want
    assert Counter(map(tuple, corpus_pipeline.cut_repeated_passages(spark, single, "").collect())) == want


def test_pipeline_stages_work_on_what_is_kept(spark, tmp_path):
    draw = random.Random(9)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(800)]
    good = [" ".join(draw.sample(words, 90)) for _ in range(6)]
    passage = " ".join(draw.sample(words, 50))
    rows = [(i, x, "h", 1.5, i) for i, x in enumerate([*good, good[2] + " more", "short", None, f"{good[0][::-1]} {passage}",
                                                     f"{good[1][::-1]} {passage}", f"{good[3][::-1]} ask bob@example.com"])]
    # Columns with names that stages use themselves.
    schema = "doc_id long, text string, source string, row_key double, passage_starts long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "source", "row_key", "passage_starts"], name
    got = by_id(docs)
    assert sorted(got) == [0, 1, 2, 3, 4, 5, 9, 10, 11]
    assert got[9].text.strip() == good[0][::-1] and got[11].text == f"{good[3][::-1]} ask [email]" and got[4].passage_starts == 4
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {x.doc_id for x in packed} == set(got)


def test_empty_tables(spark):
    path, _ = tokenizer("word_bpe_49k.json")
    byte_level, _ = tokenizer("byte_bpe_50k.json")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    for result in (jaccard_join.near_duplicate_groups(empty), repeated_passages.remove_repeated_passages(empty),
                   bpe.encode_documents(empty, byte_level), token_counts.count_tokens(empty, byte_level, 50), private_data.find_private_data(empty),
                   main_text.extract_main_text(pages, main_text.train_text_model(pages)), host_quality.keep_good_documents(empty),
                   host_quality.judge_documents(empty), packing.pack_documents(empty, path),
                   language_id.identify_languages(empty, language_id.learn_dictionaries(empty)),
                   nearest_vectors.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"), 50, 5)):
        assert result.collect() == []
