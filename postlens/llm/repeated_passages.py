"""Exact removal of passages that occur more than once in a corpus."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import DRIVER_READS, Words, covered, mix, text_slices, window_hashes, windows_inside

# A window stands or falls with the smallest hash among its runs of this many words.
ANCHOR_WORDS = 8
WINDOW_BLOCK = 1 << 15
# The sketch has two rows of cells, about 8 cells to an anchor, and at most this many in a row.
BYTES_PER_CELL = 12
MAX_CELLS = 1 << 30
SKETCH_PARTS = 256
# Suspected windows are compared in parts of about the windows of this many bytes of text.
PART_BYTES = 8 << 20
_SECOND = np.uint64(0xD6E8FEB86659FD93)


class Windows:
    """All windows of a slice of texts: their places and the hash of each one's anchor."""

    def __init__(self, texts: pa.Array, size: int):
        self.words = Words(texts)
        self.hashes = self.words.hashes()
        self.size = size
        anchor = min(ANCHOR_WORDS, size)
        count = max(len(self.hashes) - size + 1, 0)
        self.at = np.flatnonzero(windows_inside(self.words.bounds, size, count))
        if not len(self.at):
            self.anchors = self.anchor_at = np.zeros(0, np.int64)
            return
        runs = window_hashes(self.hashes, anchor)
        inner = sliding_window_view(runs, size - anchor + 1)
        # Picking windows copies their runs, so this goes block by block.
        blocks = (self.at[i:i + WINDOW_BLOCK] for i in range(0, len(self.at), WINDOW_BLOCK))
        self.anchor_at = np.concatenate([at + inner[at].argmin(1) for at in blocks])
        self.anchors = runs[self.anchor_at]


def _cells(anchors: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each anchor in both rows of the sketch, rows one after the other."""
    mask = np.uint64(cells - 1)
    return anchors & mask, (mix(anchors ^ _SECOND) & mask) + np.uint64(cells)


def _pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts pairs, and whether each pair in that order equals the one before."""
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    same = np.zeros(len(order), bool)
    same[1:] = (first[1:] == first[:-1]) & (second[1:] == second[:-1])
    return order, same


def _dealt(part: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """The bytes of ``columns`` cut up by part."""
    order = np.argsort(part, kind="stable")
    found, begins = np.unique(part[order], return_index=True)
    for number, a, b in zip(found.tolist(), begins, [*begins[1:], len(order)]):
        yield number, *(x[order[a:b]].tobytes() for x in columns)


def _repeated_starts(table: pa.Table) -> pa.Table:
    """Compare the windows of one part exactly: (passage_row, starts) of those found twice or more."""
    first, second, rows, starts = (
        np.frombuffer(b"".join(table[name].to_pylist()), kind)
        for name, kind in (("first", "u8"), ("second", "u4"), ("rows", "i8"), ("starts", "i4")))
    # Places that need no comparison have no hashes, and come in records of their own.
    asked = np.repeat([x > 0 for x in pc.binary_length(table["first"]).to_pylist()], [x // 4 for x in pc.binary_length(table["starts"]).to_pylist()])
    order, same = _pairs(first, second)
    window = np.cumsum(~same) - 1
    here = starts[asked][order]
    hit = (np.bincount(window, 1 + (here < 0)) > 1)[window] & (here >= 0) if len(order) else np.zeros(0, bool)
    rows = np.concatenate([rows[asked][order][hit], rows[~asked]])
    starts = np.concatenate([here[hit], starts[~asked]])
    order, same = _pairs(rows, starts)
    rows, starts = rows[order][~same], starts[order][~same]
    found, begins = np.unique(rows, return_index=True)
    return pa.table({"passage_row": pa.array(found, pa.int64()),
                     "starts": pa.ListArray.from_arrays(pa.array([*begins, len(rows)], pa.int32()), pa.array(starts, pa.int32()))})


def repeated_anchor_bits(docs: DataFrame, size: int, cells: int) -> np.ndarray:
    """Count-min sketch of the anchors of all windows, reduced to one bit per cell: counted twice or more.

    Every batch counts its anchors in a sparse sketch; the sketches are added up in ``SKETCH_PARTS``
    parts, and the driver receives the finished bits, whose number is fixed by ``cells``.
    """
    part_cells = 2 * cells // SKETCH_PARTS

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            windows = Windows(batch.column("text"), size)
            _, first = np.unique(windows.anchor_at, return_index=True)
            found, times = np.unique(np.concatenate(_cells(windows.anchors[first].view(np.uint64), cells)), return_counts=True)
            bounds = np.searchsorted(found, np.arange(SKETCH_PARTS + 1, dtype=np.uint64) * np.uint64(part_cells))
            inside = (found % np.uint64(part_cells)).astype("<u4")
            rows = [(part, inside[a:b].tobytes(), np.packbits(times[a:b] > 1).tobytes())
                    for part, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
            if rows:
                parts, places, many = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts, pa.int32()), pa.array(places, pa.binary()), pa.array(many, pa.binary())],
                    names=["part", "places", "many"])

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = defaultdict(lambda: np.zeros(part_cells, bool))
        twice = defaultdict(lambda: np.zeros(part_cells, bool))
        for batch in batches:
            for part, places, many in zip(*(x.to_pylist() for x in batch.columns)):
                places = np.frombuffer(places, "<u4")
                again = np.unpackbits(np.frombuffer(many, np.uint8), count=len(places)).astype(bool)
                twice[part][places] |= again | once[part][places]
                once[part][places] = True
        for part, bits in twice.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([np.packbits(bits).tobytes()], pa.binary())], names=["part", "bits"])

    sketches = docs.select("text").mapInArrow(count, "part int, places binary, many binary")
    merged = sketches.repartition("part").mapInArrow(merge, "part int, bits binary")
    bits = np.zeros(2 * cells // 8, np.uint8)
    for row in merged.repartition(DRIVER_READS).toLocalIterator():
        bits[row.part * part_cells // 8:(row.part + 1) * part_cells // 8] = np.frombuffer(row.bits, np.uint8)
    return bits


def remove_repeated_passages(docs: DataFrame, size: int = 35) -> DataFrame:
    """Cut every word that lies in a run of ``size`` words also found elsewhere, in any document.

    Returns ``docs`` with the remaining ``text``, and two columns put first: ``passage_words``, the
    words of the text before, and ``passage_words_removed``. All occurrences go, the first one too,
    judged on the texts as given. Words are separated by ASCII white space; what remains keeps its
    own spacing, and untouched texts stay as they are. Null texts stay null and have no words.
    Repeated rows repeat each other's windows. Rows are told apart by a 64-bit hash of id and text.

    A sketch of all windows tells which ones may be repeated; it errs only towards more. Those are
    compared exactly, by 96-bit hashes. A slice of texts sends each of its windows once: what it
    holds twice it already knows to be repeated, so frequent passages do not pile up in one task.
    """
    spark = docs.sparkSession
    key = F.xxhash64(F.col("doc_id").cast("string"), "text")
    rows = docs.select(key.alias("row_key"), F.col("text").cast("string").alias("text"))
    length = rows.agg(F.sum(F.octet_length("text")).alias("n")).first().n or 0
    cells = min(MAX_CELLS, max(1 << 20, 1 << (length // BYTES_PER_CELL).bit_length()))
    parts = max(SKETCH_PARTS, length // PART_BYTES)
    repeated_anchors = spark.sparkContext.broadcast(repeated_anchor_bits(rows, size, cells))

    def suspects(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = repeated_anchors.value
        for batch in text_slices(batches):
            windows = Windows(batch.column("text"), size)
            maybe = np.ones(len(windows.at), bool)
            for cell in _cells(windows.anchors.view(np.uint64), cells):
                maybe &= (bits[cell >> np.uint64(3)] >> (np.uint8(7) - (cell & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
            if not maybe.any():
                continue
            at = windows.at[maybe]
            owner = np.searchsorted(windows.words.bounds, at, "right") - 1
            row = batch.column("row_key").to_numpy()[owner]
            start = (at - windows.words.bounds[owner]).astype("i4")
            first = window_hashes(windows.hashes, size)[at]
            second = (window_hashes(mix(windows.hashes ^ _SECOND), size)[at] >> np.uint64(32)).astype("u4")
            order, same = _pairs(first, second)
            settled = np.zeros(len(at), bool)
            settled[order[same]] = settled[order[np.flatnonzero(same) - 1]] = True
            # One of each kind is sent; without a place when it only tells others.
            sent = order[~same]
            records = list(_dealt(first[sent] % np.uint64(parts), first[sent], second[sent], row[sent], np.where(settled, np.int32(-1), start)[sent]))
            row, start = row[settled], start[settled]
            order, same = _pairs(row, start)
            row, start = row[order][~same], start[order][~same]
            records += [(part, b"", b"", *places) for part, *places in _dealt(mix(row.view(np.uint64)) % np.uint64(parts), row, start)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*records), (pa.int32(), *[pa.binary()] * 4))],
                names=["part", "first", "second", "rows", "starts"])

    found = rows.mapInArrow(suspects, "part int, first binary, second binary, rows binary, starts binary")
    starts = (found.groupBy("part").applyInArrow(_repeated_starts, "passage_row long, starts array<int>")
              .groupBy("passage_row").agg(F.flatten(F.collect_list("starts")).alias("passage_starts")))
    names = [x for x in docs.columns if x not in ("passage_words", "passage_words_removed")]
    # The last column, by a name that no other has.
    last = "passage_starts" + "_" * max(map(len, names))
    joined = (docs.select(F.struct(*names).alias("row"), key.alias("passage_row"))
              .join(starts.hint("shuffle_hash"), "passage_row", "left").select("row.*", F.col("passage_starts").alias(last)))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            place = batch.schema.get_field_index("text")
            words = Words(batch.column(place))
            starts = np.zeros(len(words.starts), bool)
            for i, own in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                if own:
                    starts[words.bounds[i] + np.array(own)] = True
            gone = covered(starts, size, len(starts))
            removed = words.per_text(gone, words.bounds)
            texts = batch.column(place).to_pylist()
            for i in np.flatnonzero(removed):
                a, b = words.bounds[i], words.bounds[i + 1]
                # A removed word takes the white space after it along.
                nexts = np.append(words.starts[a + 1:b], words.offsets[i + 1])
                steps = np.zeros(words.offsets[i + 1] - words.offsets[i] + 1, np.int8)
                own = gone[a:b]
                steps[words.starts[a:b][own] - words.offsets[i]] += 1
                steps[nexts[own] - words.offsets[i]] -= 1
                keep = np.cumsum(steps[:-1]) == 0
                texts[i] = words.data[words.offsets[i]:words.offsets[i + 1]][keep].tobytes().decode()
            columns = [pa.array(np.diff(words.bounds), pa.int64()), pa.array(removed, pa.int64())]
            for i in range(batch.num_columns - 1):
                columns.append(pa.array(texts, batch.schema.field(i).type) if i == place else batch.column(i))
            yield pa.RecordBatch.from_arrays(
                columns, names=["passage_words", "passage_words_removed", *batch.schema.names[:-1]])

    kept = docs.select(F.lit(0).cast("long").alias("passage_words"), F.lit(0).cast("long").alias("passage_words_removed"), *names)
    return joined.mapInArrow(cut, kept.schema)
