"""Topics learned from words, on made-up posts."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postlens.functions.text import words
from postlens.operators import topics
from postlens.plans import topic_jobs

SIZES = {"uno": 100, "dos": 130, "tres": 2000}


def made_posts(draw, per_topic, first):
    common = [f"w{i}" for i in range(2000)]
    rows = []
    for number, (topic, size) in enumerate(per_topic.items()):
        for _ in range(size):
            text = draw.choices(common, [1 / (i + 5) for i in range(2000)], k=draw.randint(2, 30)) + [f"PROPIA{number}"]
            draw.shuffle(text)
            rows.append((first + len(rows), " ".join(text), topic))
    return rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    draw = random.Random(3)
    tagged, other = made_posts(draw, SIZES, 0), made_posts(draw, dict.fromkeys(SIZES, 200), 10_000)
    odd = [(20_000, None, None), (20_001, "  \n", None), (20_002, "##", None), (20_003, None, None), (20_003, "propia1", None), (None, "propia1", None)]
    root = str(tmp_path_factory.mktemp("posts"))
    rows = spark.createDataFrame([*tagged, *tagged[:50], *other, *odd], "id long, text string, topic string")
    post = {"crawl_id": "1L", "page_no": "1", "fetched_at": "timestamp'2024-05-01'", "company": "'lumetra'", "created_at": "'Wed May 01 10:00:00 +0000 2024'",
            "lang": "'es'", "user": "named_struct('id', 1L, 'screen_name', 'ana', 'location', '')", "hashtags": "array('tag')"}
    rows.selectExpr("id", "text", *(f"{v} AS {k}" for k, v in post.items()), *(f"0L AS {x}" for x in (
        "reply_count", "retweet_count", "favorite_count", "view_count", "in_reply_to", "quote_count")), "'' AS quote").write.parquet(f"{root}/raw_posts.parquet")
    tags = spark.createDataFrame(tagged, "id long, text string, topic string").selectExpr("id", "'x' AS company", "concat(upper(topic), ' ') AS topic")
    tags.unionByName(spark.createDataFrame([(10_001, "x", "  "), (77_777, "x", "nunca")], tags.schema)).write.parquet(f"{root}/post_topics.parquet")
    return root, {id: topic for id, _, topic in other}


def test_posts_get_the_topic_of_their_word(spark, tables, tmp_path):
    root, want = tables
    out = str(tmp_path)
    got = {x.id: x for x in topic_jobs.predict_missing_topics(spark, root, out).collect()}
    assert got.keys() == want.keys() | {20_000, 20_001, 20_002, 20_003}
    assert [(x.topic, x.confidence) for x in (got[20_000], got[20_001])] == [(None, None)] * 2
    assert got[20_002].topic in SIZES and got[20_003].topic == "dos"
    assert all(0 < x.confidence <= 1 for x in got.values() if x.topic)
    assert sum(got[id].topic == topic for id, topic in want.items()) >= 0.95 * len(want)
    measured = {x.topic: x for x in spark.read.parquet(f"{out}/accuracy").collect()}
    assert measured.keys() == SIZES.keys() and all(x.right >= 0.9 * x.posts > 0 for x in measured.values())
    again = topic_jobs.predict_missing_topics(spark, root, model_path=f"{out}/model")
    assert {x.id: x for x in again.collect()} == got


def test_without_tagged_posts_there_are_no_topics(spark):
    posts = spark.createDataFrame([(1, True, ["a"], "x")], "id long, said boolean, words array<string>, topic string")
    model = topics.learn_topics(posts.limit(0))
    assert [tuple(x) for x in topics.assign_topics(model, posts).collect()] == [(1, None, None)]
    assert [tuple(x) for x in topics.assign_topics(topics.learn_topics(posts), posts).collect()] == [(1, "x", 1.0)]


def test_words_are_runs_of_letters_and_numbers(spark):
    text = "Año½ #Ñu_x HTTPS://t.example/a-b fin, abchttp://x y.z ١٢ I'm"
    row = spark.range(1).select(words(F.lit(text)).alias("w"), words(F.lit(None).cast("string")).alias("none")).first()
    assert row.w == ["año½", "ñu", "x", "fin", "abc", "y", "z", "١٢", "i", "m"] and row.none is None


def test_groups_of_posts_are_found_without_tags(spark):
    draw = random.Random(5)
    rows = []
    for group in range(12):
        own = [f"g{group}w{i}" for i in range(20)]
        rows += [(len(rows) + i, True, list(dict.fromkeys(draw.choices(own, k=draw.randint(15, 30))))) for i in range(draw.choice([200, 390]))]
    posts = spark.createDataFrame([*rows, (-1, False, [])], "id long, said boolean, words array<string>")
    model = topics.discover_subjects(posts, 12)
    got = {x.id: x.topic for x in topics.assign_topics(model, posts).collect()}
    assert got.pop(-1) is None and set(got.values()) <= {str(i) for i in range(12)}
    # Each group belongs to the subject that most of its posts have; a subject stands for one group.
    pairs = Counter((words[0].split("w")[0], got[id]) for id, _, words in rows)
    right, groups, subjects = 0, set(), set()
    for (group, subject), count in pairs.most_common():
        if group not in groups and subject not in subjects:
            right, groups, subjects = right + count, groups | {group}, subjects | {subject}
    assert right >= 0.75 * len(rows)
    typical = topics.typical_words(model, 5).collect()
    assert max(x["rank"] for x in typical) == 5 and all(x.weight > 0 for x in typical)
    assert topics.assign_topics(topics.discover_subjects(posts.filter("id < 0"), 12), posts.filter("id < 0")).first().topic is None
