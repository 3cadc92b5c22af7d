"""Exact token counts of every prefix of a text, for truncation and budget questions."""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import text_slices
from postlens.llm.bpe import CHUNK, PIECE, SHORT_WORD, Codec, Remembered

_WHITE = frozenset(chr(c) for c in (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
# Until their last letter comes, the apostrophe is a piece of its own.
CONTRACTIONS = ("'re", "'ve", "'ll")
REMEMBERED_PAIRS = 500_000


class PrefixCounter:
    """Counts tokens of all prefixes of a text by dynamic programming.

    The last token of an encoded prefix is the one that ends the prefix, leaves a shorter prefix
    whose own last token may stand before it, and there is exactly one such token. So the count of
    a prefix is that of the shorter one plus 1, and no prefix is encoded anew.
    """

    def __init__(self, path: str):
        self.codec = Codec(path)
        vocabulary = self.codec.vocabulary
        special = set(vocabulary.special.values())
        self.token = {b: i for i, b in enumerate(vocabulary.bytes_of) if b and i not in special}
        # Lengths of the tokens that may end a text, by its last three bytes or, if no token ends so, fewer.
        by_end = defaultdict(set)
        for token in self.token:
            by_end[token[-3:]].add(len(token))
        self.lengths = {end: sorted(own.union(*(by_end.get(end[i:], ()) for i in range(1, len(end)))), reverse=True)
                        for end, own in by_end.items()}
        self.may_follow: dict[int, bool] = {}
        # The piece counted last: its bytes, and count and last token of each of its prefixes.
        self.latest: tuple[bytes, list[int], list[int]] = b"", [0], [-1]
        self.pieces = Remembered(self._piece_counts)
        self.chunks = Remembered(self._chunk_counts)

    def _follows(self, left: int, right: int) -> bool:
        """Whether the text of the two tokens is encoded as just these two; left < 0: as right alone."""
        key = left * self.codec.vocabulary.size + right
        known = self.may_follow.get(key)
        if known is None:
            bytes_of = self.codec.vocabulary.bytes_of
            pair = [left, right] if left >= 0 else [right]
            known = self.codec.vocabulary.encode_word(b"".join(bytes_of[x] for x in pair)) == pair
            if len(self.may_follow) >= REMEMBERED_PAIRS:
                self.may_follow.clear()
            self.may_follow[key] = known
        return known

    def _piece_counts(self, piece: str) -> bytes:
        """Tokens of the first 1, 2, ... characters of a piece that the split pattern keeps whole."""
        data, token, lengths, follows = piece.encode(), self.token.get, self.lengths, self._follows
        before, counts, last = self.latest
        shared = 0
        for a, b in zip(before, data):
            if a != b:
                break
            shared += 1
        # What the piece before this one began with needs no new work.
        del counts[shared + 1:], last[shared + 1:]
        for end in range(shared + 1, len(data) + 1):
            tail = data[max(0, end - 3):end]
            for length in lengths.get(tail) or lengths.get(tail[-2:]) or lengths[tail[-1:]]:
                start = end - length
                if start < 0:
                    continue
                found = token(data[start:end])
                if found is not None and follows(last[start], found):
                    counts.append(counts[start] + 1)
                    last.append(found)
                    break
        self.latest = data, counts, last
        if len(data) == len(piece):
            return array("I", counts[1:]).tobytes()
        # A character ends where the next byte does not continue it.
        return array("I", [counts[i] for i in range(1, len(data) + 1) if i == len(data) or data[i] & 0xC0 != 0x80]).tobytes()

    def prepare(self, texts: list[str | None]) -> list[list[str]]:
        """Cut texts into chunks, and count new pieces in sorted order, so that neighbours share beginnings."""
        cut = [CHUNK.findall(x or "") for x in texts]
        new = [x for x in set().union(*cut) if len(x) <= SHORT_WORD and x not in self.chunks and x not in self.chunks.older]
        for piece in sorted({piece for x in new for piece in PIECE.findall(x)}):
            self.pieces[piece]
        return cut

    def _chunk_counts(self, chunk: str) -> bytes:
        pieces = PIECE.findall(chunk)
        if len(pieces) == 1 and chunk not in CONTRACTIONS:
            return self.pieces[chunk]
        counts, done = array("I"), 0
        for piece in pieces:
            inside = array("I", self.pieces[piece])
            if piece in CONTRACTIONS:
                inside[1] = 2
            counts.extend([done + x for x in inside])
            done = counts[-1]
        blanks = len(chunk) - len(chunk.lstrip("".join(_WHITE)))
        if 1 < blanks < len(chunk):
            # Cut right before the word, the white space is one piece; the word takes its last one.
            counts[blanks - 1] = array("I", self.pieces[chunk[:blanks]])[-1]
        return counts.tobytes()

    def _parts(self, text: str) -> list[bytes]:
        parts, done = [], 0
        for match in self.codec.special.finditer(text):
            parts += map(self.chunks.__getitem__, CHUNK.findall(text[done:match.start()]))
            # Until it is complete, a special string is ordinary text after what stands before it.
            before = CHUNK.findall(text[done:match.start()])[-1:] or [""]
            opened = np.frombuffer(self._chunk_counts(before[0] + match[0][:-1]), "u4")
            base = int(opened[len(before[0]) - 1]) if before[0] else 0
            counts = opened[len(before[0]):].astype(np.int64) - base
            parts.append(np.append(counts, 1).astype(np.int32).tobytes())
            done = match.end()
        parts += map(self.chunks.__getitem__, CHUNK.findall(text[done:] if done else text))
        return parts

    def counts(self, text: str | None) -> np.ndarray:
        """Token counts of the first 1, 2, ... code points of ``text``."""
        parts = self._parts(text or "")
        if not parts:
            return np.zeros(0, np.int64)
        inside = np.frombuffer(b"".join(parts), np.int32).astype(np.int64)
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) // 4)
        totals = np.cumsum(inside[ends - 1])
        return inside + np.repeat(totals - inside[ends - 1], np.diff(ends, prepend=0))

    def fit(self, text: str | None, chunks: list[str], budget: int) -> tuple[int, int]:
        """Tokens of ``text``, cut into ``chunks``, and characters of its longest prefix within ``budget``."""
        if not chunks:
            return 0, 0
        if self.codec.special.search(text):
            counts = self.counts(text)
            fitting = np.flatnonzero(counts <= budget)
            return int(counts[-1]), int(fitting[-1]) + 1 if len(fitting) else 0
        parts = list(map(self.chunks.__getitem__, chunks))
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) // 4)
        totals = np.cumsum(np.frombuffer(b"".join(parts), np.int32)[ends - 1], dtype=np.int64)
        # Only the chunk that crosses the budget needs a look at its prefixes.
        at = int(np.searchsorted(totals, budget, "right"))
        fits, done = (int(ends[at - 1]), int(totals[at - 1])) if at else (0, 0)
        if at < len(parts):
            inside = np.flatnonzero(np.frombuffer(parts[at], np.int32) <= budget - done)
            fits += int(inside[-1]) + 1 if len(inside) else 0
        return int(totals[-1]), fits


@lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    """One counter per worker process and vocabulary file."""
    return PrefixCounter(path)


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def prefix_token_counts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """(doc_id, prefix_tokens): element i counts the tokens of the first i + 1 characters.

    Null and empty texts have an empty array. One row per row of ``docs``.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(vocabulary_path)
        for batch in text_slices(batches):
            texts = batch.column("text").to_pylist()
            counter.prepare(texts)
            arrays = [counter.counts(x).astype(np.int32) for x in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(arrays, pa.list_(pa.int32()))], names=["doc_id", "prefix_tokens"])

    return _rows(docs).mapInArrow(count, "doc_id long, prefix_tokens array<int>")


def count_tokens(docs: DataFrame, vocabulary_path: str, budget: int) -> DataFrame:
    """Token counts of whole texts and where to cut them to fit a budget, read off the prefix counts.

    Returns (doc_id, n_bytes, n_tokens, over_limit, fitting_chars): size in UTF-8, tokens, whether
    they exceed ``budget``, and the length in characters of the longest prefix that fits. Null and
    empty texts count 0. One row per row of ``docs``; other columns are not carried along.
    """
    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(vocabulary_path)
        for batch in text_slices(batches):
            texts = batch.column("text").to_pylist()
            rows = [(len((text or "").encode()), *counter.fit(text, chunks, budget)) for text, chunks in zip(texts, counter.prepare(texts))]
            sizes, tokens, fits = (pa.array(x, pa.int64()) for x in zip(*rows))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, tokens, fits],
                                             names=["doc_id", "n_bytes", "n_tokens", "fitting_chars"])

    counted = _rows(docs).mapInArrow(answer, "doc_id long, n_bytes long, n_tokens long, fitting_chars long")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > budget).alias("over_limit"), "fitting_chars")
