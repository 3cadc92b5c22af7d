"""Language identification by compression: the language whose sample text helps most wins."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.batches import text_slices

# Bounds of the learning sample: documents per language, characters of the passage that each one
# gives from anywhere in its text, and bytes of them all.
SAMPLE_DOCUMENTS = 200
SAMPLE_CHARS = 500
DICTIONARY_BYTES = 16 << 10
BLOCK_CHARS = 2000
# Lower levels search the dictionary too coarsely, higher ones spend their gains on other things.
LEVEL = 12
# A prediction is doubtful when the best language saves less than this share over the second best.
MIN_MARGIN = 0.01
# On dictionaries of equal size, a language must save this share and these bytes over the leading
# one: small dictionaries differ by chance, most of all on short texts.
MIN_EQUAL_MARGIN = 0.015
MIN_EQUAL_BYTES = 5
# Cut dictionaries that a task keeps ready.
CUT_DICTIONARIES = 64

UNKNOWN = "und"


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """One raw-content dictionary per language from (text, lang) rows.

    Each language gives passages of up to ``SAMPLE_DOCUMENTS`` texts, chosen by their hash, and keeps
    at most ``DICTIONARY_BYTES`` of them. A passage of ``SAMPLE_CHARS`` begins at a place drawn from the
    whole text, the same one in every run. Equal passages count once. Rows without text or language,
    and passages without letters, teach nothing.
    """
    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    begins = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    place = F.pmod(F.xxhash64("text"), begins).cast("int") + 1
    rows = rows.where(F.col("lang").isNotNull()).select("lang", F.substring("text", place, F.lit(SAMPLE_CHARS)).alias("text"))
    rows = rows.where(F.col("text").rlike(r"\p{L}")).withColumn("draw", F.xxhash64("text"))
    # Ranking moves hashes only; there is one limit per language.
    pick = Window.partitionBy("lang").orderBy("draw")
    limits = (rows.select("lang", "draw").distinct().withColumn("place", F.row_number().over(pick))
              .where(F.col("place") <= SAMPLE_DOCUMENTS).groupBy("lang").agg(F.max("draw").alias("last_draw")))
    chosen = (rows.join(F.broadcast(limits), "lang").where(F.col("draw") <= F.col("last_draw"))
              .select("lang", "draw", "text").distinct().orderBy("lang", "draw"))
    texts: dict[str, list[bytes]] = defaultdict(list)
    for row in chosen.toLocalIterator():
        texts[row.lang].append(row.text.lower().encode())
    return {lang: b"\n".join(x)[-DICTIONARY_BYTES:] for lang, x in sorted(texts.items())}


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_dict_id=False)


def _size(compressor: zstandard.ZstdCompressor, blocks: list[bytes]) -> int:
    return sum(len(compressor.compress(block)) for block in blocks)


class Compressors:
    """Measures how small each language's dictionary makes a text.

    A language with little sample text has a smaller dictionary, which saves less. It also wins when
    it clearly beats the leading language with that one's dictionary cut to the same size.
    """

    def __init__(self, dictionaries: dict[str, bytes]):
        self.dictionaries = dict(sorted(dictionaries.items()))
        self.compressors = {lang: _compressor(x) for lang, x in self.dictionaries.items()}
        self.cut = lru_cache(CUT_DICTIONARIES)(lambda lang, size: _compressor(self.dictionaries[lang][-size:]))

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, score, accepted). The whole text counts, in blocks that do not learn from each other."""
        if not text or not self.compressors or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        text = text.lower()
        blocks = [text[i:i + BLOCK_CHARS].encode() for i in range(0, len(text), BLOCK_CHARS)]
        sizes = sorted((_size(x, blocks), lang) for lang, x in self.compressors.items())
        best, leader = sizes[0]
        winner, margin = leader, 1 - best / (sizes[1][0] if len(sizes) > 1 else 2 * best)
        least = 0.0
        for size, lang in sizes[1:]:
            learned = len(self.dictionaries[lang])
            if learned < len(self.dictionaries[leader]):
                equal = _size(self.cut(leader, learned), blocks)
                saved = 1 - size / equal
                if equal - size >= MIN_EQUAL_BYTES and saved >= MIN_EQUAL_MARGIN and saved > least:
                    winner, margin, least = lang, saved, saved
        return winner, min(1.0, 0.5 + margin * 5), margin >= MIN_MARGIN


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """Predict each whole text's language: (doc_id, lang_pred, score, accepted).

    ``lang_pred`` is ``und`` with score 0 for null texts, texts without a letter, and when nothing
    was learned. ``accepted`` is false where the two best languages are too close to call. Ties go
    to the first language by name. One row per row of ``docs``.
    """
    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = Compressors(dictionaries)
        for batch in text_slices(batches):
            langs, scores, accepted = zip(*map(compressors.predict, batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                names=["doc_id", "lang_pred", "score", "accepted"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, accepted boolean")
