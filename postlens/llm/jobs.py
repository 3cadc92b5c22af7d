"""Corpus jobs of (spark, folder of tables): each applies one operator to a whole table.

They return digests of what the operators make (checksums of ids, texts and spans), so that results
can be compared between runs and engines without storing the texts again. Tokenizer files are taken
from ``tokenizer_dir``, by default the folder named by the environment variable TOKENIZER_DIR; every
executor must be able to read it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import (
    bpe,
    decontamination,
    fill_in_middle,
    host_quality,
    importance_sampling,
    jaccard_join,
    language_id,
    main_text,
    nearest_vectors,
    packing,
    private_data,
    repeated_passages,
    token_counts,
)

BYTE_LEVEL = "byte_bpe_50k.json"
LOWER_CASE = "word_bpe_49k.json"
CONTEXT_TOKENS = 512
SEQUENCE_TOKENS = 4096
FOLDS = 5


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _tokenizer(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = _documents(spark, sf_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    dictionaries = language_id.learn_dictionaries(docs.where(~held_out))
    predicted = language_id.identify_languages(docs, dictionaries)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word 5-grams."""
    return jaccard_join.near_duplicate_groups(_documents(spark, sf_dir), percent=80)


def encode_texts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and the text decoded from them, as checksums."""
    encoded = bpe.encode_documents(_documents(spark, sf_dir), _tokenizer(BYTE_LEVEL, tokenizer_dir), decode=True)
    return encoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def find_private_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data per document: counts and checksum of the plain spans, and all spans as text."""
    found = private_data.find_private_data(_documents(spark, sf_dir))
    plain = F.filter("spans", lambda x: ~x.disguised)

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter(plain, lambda x: x.kind == kind)).cast("long")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in private_data.KINDS),
        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda x: x.disguised)).cast("long").alias("n_disguised"))


def cut_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that lie in passages found more than once, and a checksum of the rest."""
    docs = _documents(spark, sf_dir).select("doc_id", "text")
    cut = repeated_passages.remove_repeated_passages(docs, size=35)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", F.col("passage_words").alias("n_words"), F.col("passage_words_removed").alias("n_removed"),
                      F.sha2(words, 256).alias("kept_sha256"))


def count_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document and whether they exceed a context of 512."""
    return token_counts.count_tokens(_documents(spark, sf_dir), _tokenizer(BYTE_LEVEL, tokenizer_dir), CONTEXT_TOKENS)


def pack_sequences(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every document in training sequences of 4096 tokens."""
    return packing.pack_documents(_documents(spark, sf_dir), _tokenizer(LOWER_CASE, tokenizer_dir), SEQUENCE_TOKENS)


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, its ``source`` taken as the host."""
    judged = host_quality.judge_documents(_documents(spark, sf_dir))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule_failed", "failure_rate")


def find_nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth one."""
    return nearest_vectors.nearest_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), every=50, k=5)


def extract_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every web page and its length."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    found = main_text.extract_main_text(pages, main_text.train_text_model(pages))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def find_benchmark_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark texts, and a checksum of the items they belong to."""
    found = decontamination.find_benchmark_texts(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def fill_in_middle_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, cut between lines, with checksums of the example and of what it gives back."""
    made = fill_in_middle.fill_in_middle(_documents(spark, sf_dir), "lines", percent=100, suffix_first_percent=50, seed=7)
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"), F.sha2(fill_in_middle.restored_text(), 256).alias("restored_sha256"))


def sample_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Likeness of every document to the benchmark texts, and the twentieth of the documents drawn by it."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    drawn = importance_sampling.sample_like_target(_documents(spark, sf_dir), benchmark, percent=5, min_words=20, seed=42)
    return drawn.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))
