"""Packing tokenised documents into training sequences of bounded length."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.batches import text_slices
from postlens.llm.bpe import pack
from postlens.session import cut_lineage

# Text encoded at once: each distinct word in it is looked up once.
SLICE_BYTES = 8 << 20
REMEMBERED_WORDS = 600_000
REMEMBERED_IDS = 8_000_000
# Letters that neither normalising nor lower-casing changes, whatever stands next to them, and a mark that is a token of its own.
SMALL_WORD = "^[a-zß-öø-ÿά-ώа-џ]+[.,]?$"


def _strings(words: pa.Array) -> list[str]:
    return words.to_numpy(zero_copy_only=False).tolist()


def _blocks(text: str) -> list[str]:
    """A long text cut after blanks."""
    begin, out = 0, []
    while begin < len(text):
        end = text.find(" ", begin + SLICE_BYTES) + 1 or len(text)
        out.append(text[begin:end])
        begin = end
    return out


class WordIds:
    """Ids of a tokenizer that lower-cases texts, drops white space and never joins text across it.

    Texts are cut at blanks and line ends. Each distinct word of a slice is looked up once, and the tokenizer only sees words
    it has not met lately.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Words of small letters stay as they are when normalised, and need cutting at blanks only.
        self.small = Tokenizer(self.tokenizer.model)
        self.small.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary, suffix = self.tokenizer.get_vocab(), self.tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        # The ids of all remembered words in a row, and how many belong to each.
        self.ids, self.sizes = np.zeros(0, "<u4"), np.zeros(0, np.int64)

    def _encode_small(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of small letters, encoded as one text: the ids themselves tell where a word ends."""
        text = " ".join(_strings(words)).replace(",", " ,").replace(".", " .")
        ids = np.array(self.small.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        parts = 1 + pc.match_substring_regex(words, "[.,]$").to_numpy(zero_copy_only=False)
        ends = np.flatnonzero(self.ends_word[ids])[np.cumsum(parts) - 1] + 1
        return ids, np.diff(ends, prepend=0)

    def _encode_others(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(_strings(words), add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), "<u4", sizes.sum()), sizes

    def _learn(self, words: pa.Array) -> None:
        small = pc.match_substring_regex(words, SMALL_WORD)
        for group, encode in ((words.filter(small), self._encode_small), (words.filter(pc.invert(small)), self._encode_others)):
            if len(group):
                ids, sizes = encode(group)
                self.numbers.update(zip(_strings(group), count(len(self.numbers))))
                self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """The number under which each of these distinct words is remembered."""
        texts = _strings(words)
        numbers = np.fromiter(map(self.numbers.get, texts, repeat(-1)), np.int64, len(texts))
        new = np.flatnonzero(numbers < 0)
        self._learn(words.take(pa.array(new)))
        numbers[new] = [self.numbers[texts[i]] for i in new.tolist()]
        return numbers

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where those of each text begin and end."""
        lower = pc.replace_substring(pc.ascii_lower(pc.fill_null(texts, "")), "\n", " ")
        if len(lower) != 1 or len(lower[0].as_buffer()) <= SLICE_BYTES:
            return self._encode_slice(lower)
        ids = np.concatenate([self._encode_slice(pa.array([x]))[0] for x in _blocks(lower[0].as_py())])
        return ids, np.array([0, len(ids)])

    def _encode_slice(self, lower: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        cut = pc.split_pattern(lower, " ")
        coded = cut.flatten().dictionary_encode()
        word = self._look_up(coded.dictionary)[coded.indices.to_numpy()]
        sizes, at = self.sizes[word], (np.cumsum(self.sizes) - self.sizes)[word]
        ends = np.zeros(len(word) + 1, np.int64)
        np.cumsum(sizes, out=ends[1:])
        # Each word's ids are copied from the remembered ones to its place.
        ids = self.ids[np.repeat(at - ends[:-1], sizes) + np.arange(ends[-1])]
        bounds = np.zeros(len(lower) + 1, np.int64)
        np.cumsum(pc.list_value_length(cut).to_numpy(), out=bounds[1:])
        if len(self.numbers) > REMEMBERED_WORDS or len(self.ids) > REMEMBERED_IDS:
            self._forget()
        return ids, ends[bounds]


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One tokenizer per worker process and file."""
    return WordIds(path)


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Documents as token runs: (doc_id, piece, start, length, ids_crc32).

    Each document ends with ``end_id``; null and empty texts consist of it alone. Only documents of
    over ``capacity`` tokens are cut, into full pieces and a last one that may be shorter.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_ids(tokenizer_path), pack([end_id])
        for batch in text_slices(batches, limit=SLICE_BYTES):
            rows = []
            ids, borders = encoder.encode(batch.column("text"))
            packed = memoryview(ids.astype("<u4", copy=False)).cast("B")
            for doc_id, first, last in zip(batch.column("doc_id").to_pylist(), borders.tolist(), borders[1:].tolist()):
                for piece, start in enumerate(range(0, last - first + 1, capacity)):
                    length = min(capacity, last - first + 1 - start)
                    checksum = zlib.crc32(packed[4 * (first + start):4 * min(first + start + length, last)])
                    if start + length > last - first:
                        checksum = zlib.crc32(end, checksum)
                    rows.append((doc_id, piece, start, length, checksum))
            columns = zip(*rows)
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit-decreasing packing of ``counts`` (length -> pieces) planned without the pieces.

    Alike sequences are handled as one group. Returns slots (length, first_rank, end_rank,
    first_sequence, per_sequence, offset): pieces of that length with ranks from first to end fill
    consecutive sequences, ``per_sequence`` in each from ``offset`` on. The number of slots depends
    on the capacity alone: each length opens or splits at most three groups, and each use of a
    group at least halves its free space.
    """
    slots, open_groups, sequences = [], [], 0  # groups: (free tokens, first sequence, sequences)
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(open_groups, (length,))
            if at == len(open_groups):
                needed = -(-left // (capacity // length))
                open_groups.append((capacity, sequences, needed))
                sequences += needed
            free, first, size = open_groups.pop(at)
            per = free // length
            # First the sequences that take as many pieces as fit, then one that takes a smaller rest.
            filled = min(size, left // per)
            for used, each in ((filled, per), (int(filled < size and 0 < left - filled * per < per), left - filled * per)):
                if used:
                    slots.append((length, rank, rank + used * each, first, each, capacity - free))
                    if free > each * length:
                        insort(open_groups, (free - each * length, first, used))
                    rank, left, first, size = rank + used * each, left - used * each, first + used, size - used
            if size:
                insort(open_groups, (free, first, size))
    return slots


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    One row per piece: (doc_id, piece, start, length, ids_crc32, sequence_id, offset). Only the
    histogram of lengths, at most ``capacity`` rows, comes to the driver; pieces take the planned
    slots by their rank among pieces of equal length. Ranks are counted in hashed shares, so that a
    length that many pieces have, such as full ones, is spread over tasks. Equal rows may swap
    places. An empty table gives no rows.
    """
    spark = docs.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = tokenised_pieces(docs, tokenizer_path, capacity, end_id)
    pieces = cut_lineage(pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares))))
    counts = cut_lineage(pieces.groupBy("length", "share").agg(F.count("*").alias("n")))
    histogram = {x.length: x.n for x in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(
        plan_sequences(histogram, capacity),
        "slot_length long, first_rank long, end_rank long, first_sequence long, per_sequence long, slot_offset long")
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(F.col("length").alias("base_length"), F.col("share").alias("base_share"),
                          F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("place", F.row_number().over(within) - 1)
              .join(bases, (F.col("length") == F.col("base_length")) & (F.col("share") == F.col("base_share")))
              .withColumn("rank", F.col("base") + F.col("place")))
    placed = ranked.join(F.broadcast(slots), (F.col("length") == F.col("slot_length"))
                         & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
    nth = F.col("rank") - F.col("first_rank")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("slot_offset") + nth % F.col("per_sequence") * F.col("length")).alias("offset"))
