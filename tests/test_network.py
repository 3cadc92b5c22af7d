"""Quotes and influence against dense and plain-Python versions on made-up posts."""

import random
from collections import Counter

import numpy as np
import pytest

from postlens.operators import network

POSTS = "company string, id long, user_id long, in_reply_to long, quote string"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(6)
    made = []
    for i in range(300):
        user = draw.choice([None, *range(20), *range(5)])
        reply = draw.choice([None, None, draw.randrange(320), i])
        quote = draw.choice([None, "", "x", f'<Tweet id="{draw.randrange(320)}">', f'<Tweet id="000{draw.randrange(9)}">',
                             '<Tweet id="99999999999999999999">', '<Tweet id="5">\n', '<Tweet id="-5">', '<Tweet id="٣">'])
        made.append((draw.choice("ab"), draw.choice([i, i, i, None, i // 2]), user, reply, quote))
    # Two authors who only answer each other, and two posts that do.
    made += [("a", 900, 70, 901, None), ("a", 901, 71, 900, '<Tweet id="900">'), ("b", 902, 72, None, None)]
    return made + made[:40]


def quoted(text):
    digits = (text or "")[11:-2]
    if text == f'<Tweet id="{digits}">' and digits.isascii() and digits.isdigit() and int(digits) < 2**63:
        return int(digits)


def test_quotes_are_counted_once(spark, rows):
    ids = {x[1] for x in rows} - {None}
    pairs = {(company, quoted(quote), id) for company, id, _, _, quote in rows if id is not None and quoted(quote) is not None}
    want = [(company, to, n, to in ids) for (company, to), n in Counter(x[:2] for x in pairs).items()]
    got = network.quote_network(spark.createDataFrame(rows, POSTS)).collect()
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 30


def test_influence_equals_the_dense_solution(spark, rows):
    author = {}
    for _, id, user, _, _ in rows:
        if id is not None and user is not None:
            author[id] = min(user, author.get(id, user))
    links = {(id, to) for _, id, _, reply, quote in rows for to in (reply, quoted(quote))
             if id in author and to in author and author[id] != author[to]}
    users = sorted({x[2] for x in rows} - {None})
    weights = np.zeros((len(users), len(users)))
    for id, to in links:
        weights[users.index(author[id]), users.index(author[to])] += 1
    given, size = weights.sum(axis=1, keepdims=True), len(users)
    spread = np.where(given > 0, weights / np.maximum(given, 1), 1 / size)
    want = np.linalg.solve(np.eye(size) - 0.85 * spread.T, np.full(size, 0.15))
    got = {x.user_id: x for x in network.author_influence(spark.createDataFrame(rows, POSTS)).collect()}
    assert sorted(got) == users
    assert [got[x].received for x in users] == weights.sum(axis=0).tolist()
    assert np.allclose([got[x].influence for x in users], want, rtol=1e-8, atol=0)
    assert abs(want.mean() - 1) < 1e-9


def test_influence_without_links(spark):
    alone = spark.createDataFrame([("a", 1, 5, 1, None), ("a", None, 6, 1, None), ("a", 2, None, None, None)], POSTS)
    assert sorted(map(tuple, network.author_influence(alone).collect())) == [(5, 0, 1.0), (6, 0, 1.0)]
    assert network.author_influence(alone.limit(0)).collect() == []
