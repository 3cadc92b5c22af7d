"""Find benchmark texts inside training documents, and remove them.

The word windows of the benchmark are hashed into a set that every executor receives. Documents are scanned
once for windows in the set; each find is verified word by word. A benchmark too large for one set is split,
and the documents are scanned once for each part.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.alphanumeric import lower_words
from postlens.llm.batches import SLICE_BYTES, Words, text_slices, window_hashes, windows_inside
from postlens.session import cut_lineage

WINDOW = 10
# Benchmark text behind one broadcast set, which takes about five times as much memory.
SET_BYTES = 16 << 20

# Runs of words found: their numbers in the text and their places in its bytes, ends exclusive.
RUNS = "array<struct<first: long, last: long, begin: long, end: long>>"
_RUNS = pa.list_(pa.struct([(x, pa.int64()) for x in ("first", "last", "begin", "end")]))


def _parts(texts: pa.Array, overlap: int) -> Iterator[tuple[Words, pa.Array, int, int]]:
    """The words of a slice of rewritten texts, with the number and byte of the first.

    One long text comes in parts, which share ``overlap`` words with the part before.
    """
    if len(texts) != 1 or len(texts[0].as_buffer()) <= SLICE_BYTES:
        yield Words(texts), texts, 0, 0
        return
    text = texts[0].as_py()
    begin, first, size = 0, 0, SLICE_BYTES
    while True:
        end = text.find(b" ", begin + size) + 1 or len(text)
        part = pa.array([text[begin:end]], pa.large_binary())
        words = Words(part)
        if end < len(text) and len(words.starts) <= overlap:
            size *= 2  # very long words: a part must hold more than it shares
            continue
        yield words, part, first, begin
        if end == len(text):
            return
        shared = len(words.starts) - overlap
        first, begin, size = first + shared, begin + int(words.starts[shared]) if overlap else end, SLICE_BYTES


def _item_parts(window: int):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = lower_words(batch.column("text"))
            for words, part, first, _ in _parts(texts, window - 1):
                if not first or len(words.starts) >= window:  # the last part may hold only what it shares
                    yield pa.RecordBatch.from_arrays([batch.column("item"), part.cast(pa.binary())], names=["item", "text"])
    return cut


class WindowSet:
    """Windows of benchmark texts by hash. A text with fewer words than a window is one window."""

    def __init__(self, items: list[str | None], texts: list[bytes], window: int = WINDOW):
        self.items, self.text = items, b" ".join(texts)
        words = Words(pa.array(texts, pa.large_binary()))
        shift = np.arange(len(texts))  # one space joins each text to the one before
        hashes, sizes, lengths = words.hashes(), [], np.diff(words.bounds)
        for size in np.unique(np.minimum(lengths[lengths > 0], window)).tolist():
            found = window_hashes(hashes, size)
            at = np.flatnonzero(windows_inside(words.bounds, size, len(found)))
            owner = np.searchsorted(words.bounds, at, "right") - 1
            if size < window:
                whole = lengths[owner] == size
                at, owner = at[whole], owner[whole]
            at = at[order := np.argsort(found[at], kind="stable")]
            owner, keys = owner[order], found[at]
            places = np.stack([words.starts[at] + shift[owner], words.ends[at + size - 1] + shift[owner]])
            # A table of the hashes' last bits answers most look-ups.
            mask = np.uint64((1 << max(10, int(8 * len(keys)).bit_length())) - 1)
            seen = np.zeros(int(mask) + 1, bool)
            seen[keys & mask] = True
            sizes.append((size, keys, owner.astype(np.int32), places, mask, seen))
        self.sizes = sizes

    def find(self, words: Words, text: bytes) -> Iterator[tuple[int, int, list[str | None]]]:
        """(first word, number of words, items) of each window of the set in ``words`` of ``text``."""
        hashes = words.hashes() if self.sizes else None
        for size, keys, owner, places, mask, seen in self.sizes:
            windows = window_hashes(hashes, size)
            at = np.flatnonzero(seen[windows & mask] & windows_inside(words.bounds, size, len(windows)))
            low, high = np.searchsorted(keys, windows[at], "left"), np.searchsorted(keys, windows[at], "right")
            verified = {}
            for start, a, b in zip(at[low < high].tolist(), low[low < high].tolist(), high[low < high].tolist()):
                passage = text[words.starts[start]:words.ends[start + size - 1]]
                if passage not in verified:
                    own = passage.split()
                    verified[passage] = {self.items[owner[i]] for i in range(a, b)
                                         if self.text[places[0, i]:places[1, i]].split() == own}
                if verified[passage]:
                    yield start, size, verified[passage]


def window_sets(benchmark: DataFrame, window: int = WINDOW, item: str = "item_id") -> Iterator[WindowSet]:
    """Sets over all texts of ``benchmark``, of bounded size each; one empty set if there are no texts."""
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    items, texts, size, made = [], [], 0, False
    for row in rows.mapInArrow(_item_parts(window), "item string, text binary").toLocalIterator():
        if texts and size + len(row.text) > SET_BYTES:
            yield WindowSet(items, texts, window)
            items, texts, size, made = [], [], 0, True
        items.append(row.item)
        texts.append(bytes(row.text))
        size += len(row.text)
    if texts or not made:
        yield WindowSet(items, texts, window)


def merged_runs(runs: Iterable[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Join runs that touch or overlap."""
    out = []
    for run in sorted(runs):
        if out and run[0] <= out[-1][1]:
            first, last, begin, end = out[-1]
            out[-1] = (first, max(last, run[1]), begin, max(end, run[3]))
        else:
            out.append(run)
    return out


def _scan(windows, column: str, window: int):
    """Add what the broadcast set finds in ``column`` to the last three columns of each batch."""
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, column):
            texts = lower_words(batch.column(column))
            n_words = np.zeros(len(texts), np.int64)
            runs, items = defaultdict(list), defaultdict(set)
            for words, part, first, begin in _parts(texts, window - 1):
                n_words = first + np.diff(words.bounds)
                text = words.data.tobytes()
                for start, size, found in windows.value.find(words, text):
                    row = int(np.searchsorted(words.bounds, start, "right")) - 1
                    offset = begin - int(words.offsets[row])
                    runs[row].append((first + start - int(words.bounds[row]), first + start + size - int(words.bounds[row]),
                                      int(words.starts[start]) + offset, int(words.ends[start + size - 1]) + offset))
                    items[row] |= found
            place = batch.num_columns - 3
            runs = [merged_runs([*(tuple(x.values()) for x in old), *runs[i]])
                    for i, old in enumerate(batch.column(place + 1).to_pylist())]
            items = [sorted({*old, *items[i]} - {None}) for i, old in enumerate(batch.column(place + 2).to_pylist())]
            runs = [[dict(zip(("first", "last", "begin", "end"), x)) for x in own] for own in runs]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:place], pa.array(n_words, pa.int64()), pa.array(runs, _RUNS), pa.array(items, pa.list_(pa.string()))],
                names=batch.schema.names)
    return scan


def _scanned(rows: DataFrame, column: str, benchmark: DataFrame, window: int, item: str) -> DataFrame:
    """``rows`` with the columns ``n_words``, ``runs`` and ``items`` after its own, which must have other names."""
    found = rows.select("*", F.lit(0).cast("long").alias("n_words"), F.array().cast(RUNS).alias("runs"),
                        F.array().cast("array<string>").alias("items"))
    for number, windows in enumerate(window_sets(benchmark, window, item)):
        found = cut_lineage(found) if number else found
        found = found.mapInArrow(_scan(rows.sparkSession.sparkContext.broadcast(windows), column, window), found.schema)
    return found


def find_benchmark_texts(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, item: str = "item_id") -> DataFrame:
    """(doc_id, n_words, n_hit, items) of every row of ``docs``: words that belong to benchmark texts, and whose.

    Words are runs of letters and digits, whatever their case. A word is hit when it lies in ``window`` consecutive
    words that an item has too, or in the whole of a shorter item. Texts without words, in either table, match nothing.
    Items without an id hit words but are not listed; ids that repeat are listed once. Repeated documents give
    equal rows. Other columns are not carried along.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    hit = F.aggregate("runs", F.lit(0).cast("long"), lambda total, x: total + x["last"] - x["first"])
    return _scanned(rows, "text", benchmark, window, item).select("doc_id", "n_words", hit.alias("n_hit"), "items")


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "cut_text"):
        texts = []
        for text, runs in zip(batch.column("cut_text").to_pylist(), batch.column("runs").to_pylist()):
            if runs:
                data, kept, done = text.encode(), [], 0
                for run in runs:
                    kept.append(data[done:run["begin"]])
                    done = run["end"]
                text = b"".join([*kept, data[done:]]).decode()
            texts.append(text)
        place = batch.schema.get_field_index("cut_text")
        yield batch.set_column(place, batch.schema.field(place), pa.array(texts, pa.string()))


def remove_benchmark_texts(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = False, window: int = WINDOW,
                           item: str = "item_id") -> DataFrame:
    """``docs`` without the words that belong to benchmark texts, or without the documents that hold any.

    What counts as such a word is as in ``find_benchmark_texts``. White space and marks around the words removed
    stay, as do all other columns, whatever their names. A document may end up without text.
    """
    names = docs.columns
    rows = docs.toDF(*("cut_text" if x == "text" else f"column{i}" for i, x in enumerate(names)))
    found = _scanned(rows, "cut_text", benchmark, window, item)
    if whole_documents:
        kept = found.where(F.size("runs") == 0)
    else:
        kept = found.mapInArrow(_cut, found.schema)
    return kept.select(*rows.columns).toDF(*names)
