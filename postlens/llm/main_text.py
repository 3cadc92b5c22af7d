"""Main text of web pages, found by boosted trees over the elements of the page."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import text_slices
from postlens.llm.page_layouts import draw_page
from postlens.llm.page_nodes import Page

# Bounds of the training set: real pages that lend blocks of text, how many each lends and the
# characters of a block, and pages drawn with them.
SAMPLE_PAGES = 200
PAGE_BLOCKS = 40
BLOCK_CHARS = 2000
DRAWN_PAGES = 600
TREES = 12
DEPTH = 5


class Tree(NamedTuple):
    """A decision tree as arrays; leaves have feature -1 and point to themselves."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray


def _tree(root: object) -> Tree:
    nodes: list[list[float]] = []

    def add(node: object) -> int:
        place = len(nodes)
        nodes.append([-1, 0.0, place, place, node.prediction()])
        if node.subtreeDepth():
            nodes[place][:2] = node.split().featureIndex(), node.split().threshold()
            nodes[place][2], nodes[place][3] = add(node.leftChild()), add(node.rightChild())
        return place

    add(root)
    feature, threshold, left, right, value = (np.array(x) for x in zip(*nodes))
    return Tree(feature.astype(int), threshold, left.astype(int), right.astype(int), value)


class TextModel(NamedTuple):
    trees: list[Tree]
    weights: list[float]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """How much more likely than not each node belongs to the main text, as a logarithm."""
        total = np.zeros(len(features))
        rows = np.arange(len(features))
        for tree, weight in zip(self.trees, self.weights):
            at = np.zeros(len(features), int)
            for _ in range(DEPTH):
                goes_left = features[rows, tree.feature[at]] <= tree.threshold[at]
                at = np.where(goes_left, tree.left[at], tree.right[at])
            total += weight * tree.value[at]
        return 2 * total


def _sample_blocks(pages: DataFrame) -> list[str]:
    """Blocks of text from all over the pages with the smallest hashes, found on the executors."""
    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            lent = []
            for draw, html in zip(*(x.to_pylist() for x in batch.columns)):
                found = [text for _, text in Page(html).runs if len(text) > 20]
                chosen = sorted(Random(draw).sample(range(len(found)), min(len(found), PAGE_BLOCKS)))
                lent.append([found[i][:BLOCK_CHARS] for i in chosen])
            yield pa.RecordBatch.from_arrays([batch.column("draw"), pa.array(lent, pa.list_(pa.string()))], names=["draw", "blocks"])

    drawn = pages.where(F.length("html") > 0).select(F.xxhash64("html").alias("draw"), F.col("html").cast("string").alias("html"))
    # Only hashes are sorted; pages follow by the largest one chosen.
    last = drawn.select("draw").distinct().orderBy("draw").limit(SAMPLE_PAGES).agg(F.max("draw").alias("draw")).first().draw
    chosen = drawn.where(F.col("draw") <= F.lit(last)).dropDuplicates(["draw"])
    return [text for row in chosen.mapInArrow(blocks, "draw long, blocks array<string>").orderBy("draw").collect() for text in row.blocks]


def train_text_model(pages: DataFrame) -> TextModel:
    """Train on drawn layouts filled with text blocks of up to ``SAMPLE_PAGES`` of the given pages.

    The pages themselves need no labels. Without any usable text, the layouts hold plain filler.
    """
    spark = pages.sparkSession
    blocks = _sample_blocks(pages) or ["Some words that stand for a sentence, as there is no text.", "Another one."]
    random, rows = Random(0), []
    for _ in range(DRAWN_PAGES):
        page = Page(draw_page(random, blocks))
        rows += [(float(node.label), Vectors.dense(x)) for node, x in zip(page.nodes, page.features())]
    data = spark.createDataFrame(rows, ["label", "features"]).coalesce(1).cache()
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=0).fit(data)
    data.unpersist()
    return TextModel([_tree(x._call_java("rootNode")) for x in model.trees], list(model.treeWeights))


def choose_nodes(parents: list[int], log_odds: np.ndarray) -> np.ndarray:
    """The most likely choice of main-text nodes that is possible for a page.

    Along every path from the root down, first come nodes around the text, then nodes of the text,
    then perhaps parts cut out of it, such as adverts; below those nothing is text again. The best
    total of each subtree is found from the leaves up, the choice from the root down.
    """
    count = len(parents)
    # Best totals of a subtree whose parent is around (0), in (1) or cut out of (2) the text.
    below = np.zeros((count, 3))
    choice = np.zeros((count, 3), int)
    for node in range(count - 1, -1, -1):
        own = below[node] + (0, log_odds[node], 0)
        best = (max((0, 1), key=own.__getitem__), max((2, 1), key=own.__getitem__), 2)
        choice[node] = best
        if parents[node] >= 0:
            below[parents[node]] += own[list(best)]
    state = np.zeros(count, int)
    for node in range(count):
        state[node] = choice[node][state[parents[node]] if parents[node] >= 0 else 0]
    return state == 1


def extract_main_text(pages: DataFrame, model: TextModel) -> DataFrame:
    """(page_id, url, text): the article of each page, one block of text per line.

    White space within a block becomes one space. Null, empty and text-free pages give the empty
    text. One row per row of ``pages``; other columns are not carried along.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            parsed = [Page(x) for x in batch.column("html").to_pylist()]
            log_odds = shared.value.log_odds(np.concatenate([x.features() for x in parsed]))
            texts, done = [], 0
            for page in parsed:
                own = log_odds[done:done + len(page.nodes)]
                done += len(page.nodes)
                chosen = choose_nodes([x.parent for x in page.nodes], own)
                texts.append("\n".join(text for node, text in page.runs if chosen[node]))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(extract, "page_id long, url string, text string")
