"""Byte-pair encoding and decoding of whole texts with the vocabulary of a public tokenizer file."""

from __future__ import annotations

import heapq
import json
import re
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import text_slices

# Unicode white space as the tokenizers' patterns see it (unlike str.isspace, without 0x1C-0x1F).
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Letters that a byte-level vocabulary file uses for the 256 byte values: printable ones stand for
# themselves, the others are numbered on from 256.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_OF_LETTER = {chr(b): b for b in _PRINTABLE} | {
    chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}
LETTER_OF_BYTE = {b: c for c, b in BYTE_OF_LETTER.items()}

# The split pattern that belongs to the byte-level vocabulary.
PIECE = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
# White space with the word after it. No piece of PIECE reaches over the end of such a chunk.
CHUNK = re.compile(rf"[{WHITE}]*+[^{WHITE}]++|[{WHITE}]++")

SHORT_WORD = 64
REMEMBERED_WORDS = 400_000
UNMERGED = 1 << 60


class Vocabulary:
    """Merge ranks and token bytes read from a byte-level ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids, merges = content["model"]["vocab"], content["model"]["merges"]
        self.word_end = content["model"].get("end_of_word_suffix") or ""
        self.size = max(ids.values()) + 1 + len(content["added_tokens"])
        self.first = [ids[LETTER_OF_BYTE[b]] for b in range(256)]
        self.last = [ids[LETTER_OF_BYTE[b] + self.word_end] for b in range(256)]
        # Two adjacent tokens as one number -> rank of their merge; rank -> token it makes.
        self.ranks: dict[int, int] = {}
        self.made: list[int] = []
        for rank, merge in enumerate(merges):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.ranks[ids[left] * self.size + ids[right]] = rank
            self.made.append(ids[left + right])
        self.special = {x["content"]: x["id"] for x in content["added_tokens"]}
        self.bytes_of: list[bytes] = [b""] * self.size
        if not self.word_end:
            for token, number in ids.items():
                self.bytes_of[number] = bytes(BYTE_OF_LETTER[c] for c in token)
        for token, number in self.special.items():
            self.bytes_of[number] = token.encode()

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one piece of text: always merge the leftmost pair of lowest rank."""
        ids = [self.first[b] for b in word[:-1]] + [self.last[word[-1]]]
        return self._merge_short(ids) if len(ids) <= SHORT_WORD else self._merge_long(ids)

    def _merge_short(self, ids: list[int]) -> list[int]:
        # ids are the parts between boundaries; adjacent[i] is the rank of merging parts i and i + 1.
        rank_of, size = self.ranks.get, self.size
        adjacent = [rank_of(a * size + b, UNMERGED) for a, b in zip(ids, ids[1:])]
        while adjacent:
            lowest = min(adjacent)
            if lowest == UNMERGED:
                break
            at = adjacent.index(lowest)
            ids[at] = self.made[lowest]
            del ids[at + 1], adjacent[at]
            if at:
                adjacent[at - 1] = rank_of(ids[at - 1] * size + ids[at], UNMERGED)
            if at < len(adjacent):
                adjacent[at] = rank_of(ids[at] * size + ids[at + 1], UNMERGED)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges for long words, with a heap of ranks instead of repeated scans."""
        rank_of, size, end = self.ranks.get, self.size, len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(rank, i) for i, (a, b) in enumerate(zip(ids, ids[1:]))
                if (rank := rank_of(a * size + b)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, left = heapq.heappop(heap)
            right = after[left]
            if ids[left] < 0 or right == end or rank_of(ids[left] * size + ids[right]) != rank:
                continue
            ids[left], ids[right] = self.made[rank], -1
            after[left] = following = after[right]
            if following < end:
                before[following] = left
            for a, b in ((before[left], left), (left, following)):
                if a >= 0 and b < end and (rank := rank_of(ids[a] * size + ids[b])) is not None:
                    heapq.heappush(heap, (rank, a))
        return [x for x in ids if x >= 0]


def pack(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class Remembered(dict):
    """Results of ``compute`` for short texts met lately, in bounded memory.

    Two generations are kept. When the younger is full it becomes the older one, and what is asked
    for again moves back to the younger.
    """

    def __init__(self, compute: Callable[[str], bytes]):
        self.compute = compute
        self.older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        result = self.older.get(text)
        if result is None:
            result = self.compute(text)
        if len(text) <= SHORT_WORD:
            self.keep(text, result)
        return result

    def keep(self, text: str, result: bytes) -> None:
        if len(self) >= REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        self[text] = result


class Codec:
    """Encodes texts to packed little-endian unsigned 32-bit ids and decodes them again."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self.pieces = Remembered(lambda piece: pack(self.vocabulary.encode_word(piece.encode())))
        self.chunks = Remembered(lambda chunk: b"".join(map(self.pieces.__getitem__, PIECE.findall(chunk))))
        self.special = regex.compile("|".join(map(regex.escape, self.vocabulary.special)) or r"(?!)")

    def encode(self, text: str | None) -> bytes:
        text, out, done = text or "", [], 0
        for match in self.special.finditer(text):
            out += map(self.chunks.__getitem__, CHUNK.findall(text[done:match.start()]))
            out.append(pack([self.vocabulary.special[match[0]]]))
            done = match.end()
        out += map(self.chunks.__getitem__, CHUNK.findall(text[done:] if done else text))
        return b"".join(out)

    def decode(self, packed: bytes | None) -> str:
        ids = np.frombuffer(packed or b"", "<u4").tolist()
        return b"".join(map(self.vocabulary.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """One codec per worker process and vocabulary file."""
    return Codec(path)


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def encode_documents(docs: DataFrame, vocabulary_path: str, decode: bool = False) -> DataFrame:
    """Token ids of every whole text: (doc_id, token_ids), ids packed as unsigned 32-bit integers.

    With ``decode``, the column ``decoded`` holds the text made from those ids again. Null and
    empty texts have no tokens. Special strings inside a text become their special token. One row
    per row of ``docs``; other columns are not carried along.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with_ids = codec(vocabulary_path)
        for batch in text_slices(batches):
            packed = [with_ids.encode(x) for x in batch.column("text").to_pylist()]
            columns = [batch.column("doc_id"), pa.array(packed, pa.binary())]
            if decode:
                columns.append(pa.array([with_ids.decode(x) for x in packed], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "token_ids", "decoded"][:len(columns)])

    return _rows(docs).mapInArrow(encode, "doc_id long, token_ids binary" + ", decoded string" * decode)


def decode_documents(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Texts of packed token ids: (doc_id, text). Null ids give the empty text."""
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with_ids = codec(vocabulary_path)
        for batch in text_slices(batches, "token_ids"):
            texts = [with_ids.decode(x) for x in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, text string")
