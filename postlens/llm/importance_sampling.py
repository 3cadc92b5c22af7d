"""Choose documents that resemble a target corpus, by the words and word pairs and triples they use.

Both corpora are counted into buckets of hashed features. A document weighs as much as the logarithm of how much
likelier its features are in the target. Noise added to the weights turns the highest scores into a sample drawn
without replacement, in proportion to that likelihood.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postlens.llm.alphanumeric import LOWER_WORDS, word_blocks
from postlens.llm.batches import text_slices
from postlens.session import cut_lineage

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 5
_bucket = BUCKETS.__rmod__


def feature_hashes(text: str) -> Iterator[tuple[list[int], list[int], list[int]]]:
    """The crc32 of every word, pair and triple of consecutive words, in blocks of the text.

    The hash of a pair goes on from that of its first word, and that of a triple from its first pair.
    """
    before, last_word, last_pair = 0, [], []
    for block in word_blocks(text.encode().translate(LOWER_WORDS)):
        words = block.split()
        if not words:
            continue
        spaced = [b" " + x for x in words]
        single = list(map(crc32, words))
        pairs = list(map(crc32, spaced[max(0, 1 - before):], last_word + single))
        triples = list(map(crc32, spaced[max(0, 2 - before):], last_pair + pairs))
        yield single, pairs, triples
        before, last_word, last_pair = before + len(words), single[-1:], (last_pair + pairs)[-1:]


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for batch in text_slices(batches):
        yield batch, [x or "" for x in batch.column("text").to_pylist()]


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for _, texts in _texts(batches):
        for text in texts:
            for hashes in feature_hashes(text):
                counts.update(map(_bucket, chain(*hashes)))
    yield pa.RecordBatch.from_arrays(
        [pa.array(counts.keys(), pa.int32()), pa.array(counts.values(), pa.int64())], names=["bucket", "features"])


def bucket_counts(texts: DataFrame) -> list[int]:
    """Features of all texts per bucket. Each task sends at most one row per bucket."""
    counted = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(_count, "bucket int, features long")
    counts = [0] * BUCKETS
    for row in counted.groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        counts[row.bucket] = row.features
    return counts


def bucket_gains(source: list[int], target: list[int]) -> list[int]:
    """What a feature of each bucket adds to a weight: thousandths of the logarithm of target over source share."""
    all_source, all_target = sum(source) + BUCKETS, sum(target) + BUCKETS
    return [math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source, target)]


def weigh_documents(docs: DataFrame, gains: list[int]) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every row. A text that is null or has no words weighs 0."""
    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _texts(batches):
            measures = []
            for text in texts:
                n_words = n_features = weight = 0
                for hashes in feature_hashes(text):
                    n_words += len(hashes[0])
                    n_features += sum(map(len, hashes))
                    weight += sum(map(gains.__getitem__, map(_bucket, chain(*hashes))))
                measures.append((n_words, n_features, weight))
            columns = zip(*measures) if measures else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in columns)],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def draw_documents(weighed: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = 42) -> DataFrame:
    """Add ``score`` and ``rank`` to weighed documents; the rank is null for those not drawn.

    Of the documents with ``min_words`` or more, ``percent`` in a hundred are drawn, rounded down, the highest
    scores first and the smaller id first among equal ones. Ranges of scores are sorted side by side, and the numbers of
    documents in earlier ranges make their places one ranking.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(drawn))).cast("long")
    scored = cut_lineage(weighed.withColumn("score", score).withColumn("short", F.col("n_words") < min_words))
    order = [F.col("short"), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    ranges = cut_lineage(scored.repartitionByRange(*order).withColumn("score_range", F.spark_partition_id()))
    sizes = sorted(map(tuple, ranges.where(~F.col("short")).groupBy("score_range").count().collect()))
    before, starts = 0, []
    for number, size in sizes:
        starts.append((number, before))
        before += size
    places = weighed.sparkSession.createDataFrame(starts, "score_range int, earlier long")
    rank = F.row_number().over(Window.partitionBy("score_range").orderBy(*order)) + F.col("earlier")
    ranked = ranges.join(F.broadcast(places), "score_range", "left").withColumn("rank", rank)
    chosen = ~F.col("short") & (F.col("rank") <= before * percent // 100)
    return ranked.select(*weighed.columns, "score", F.when(chosen, F.col("rank")).alias("rank"))


def sample_like_target(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
                       seed: int = 42) -> DataFrame:
    """Weigh ``docs`` by their likeness to the texts of ``target`` and draw the given share of them.

    Returns one row per row of ``docs``, drawn or not. Whole copies of a row, id included, share weight and score but
    have ranks of their own. Without target texts, or without documents, nothing is known and all features count the same
    or there are no rows. Other columns are not carried along.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    return draw_documents(weigh_documents(docs, gains), percent, min_words, seed)
