"""Exact similarity join of documents by the Jaccard distance of their word 5-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import DRIVER_READS, FOLDED_BYTE_VALUES, Words, text_slices, window_hashes
from postlens.llm.components import component_labels
from postlens.llm.storage import stored
from postlens.session import cut_lineage

SHINGLE_WORDS = 5
# Rounds in which the members of a region measure their distance to a pivot, before what is then
# still undecided is compared pair by pair.
PIVOT_ROUNDS = 2
MAX_BITS = 1 << 30
BIT_PARTS = 64
_SCATTER = np.uint64(0x9FB21C651E98DF25)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word 5-grams, A-Z lower-cased; shorter texts are one shingle."""
    words = Words(texts)
    hashes = words.hashes(FOLDED_BYTE_VALUES)
    bounds = words.bounds.tolist()
    return [np.unique(window_hashes(hashes[a:b], min(b - a, SHINGLE_WORDS))) if a < b else hashes[:0]
            for a, b in zip(bounds, bounds[1:])]


def _set_id(shingles: np.ndarray) -> int | None:
    return int.from_bytes(xxhash.xxh3_64_digest(shingles.tobytes()), "little", signed=True) if len(shingles) else None


def _needed(size: int | F.Column, percent: int) -> int | F.Column:
    """Size of the smallest set that can reach the similarity with one of ``size``: rounded up."""
    return -((-percent * size) // 100) if isinstance(size, int) else F.ceil(percent * size / 100)


def _with_row_key(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.xxhash64(F.col("doc_id").cast("string"), "text").alias("row_key"))


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        sets = shingle_sets(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row_key"), pa.array([_set_id(x) for x in sets], pa.int64()),
             pa.array(map(len, sets), pa.int64())], names=["doc_id", "row_key", "set_id", "n_shingles"])


def _shared_in_window(rows: DataFrame, percent: int, buckets: int) -> DataFrame:
    """(set_id, shared): how many of a set's first shingles also are among the first ones of another set.

    Shingles are ordered by hash. Two sets with n and m shingles that are similar enough have their
    first k common shingles among their first n - needed(n) + k and m - needed(m) + k; k is a
    twentieth of the size. Shingles travel packed by bucket, and one that many sets of a batch share
    travels once. Counts may be too high, as only 32 bits of a hash are compared within a bucket.
    """
    shift = np.uint64(64 - buckets.bit_length() + 1)

    def first_ones(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = {_set_id(x): x for x in shingle_sets(batch.column("text")) if len(x)}
            if not sets:
                continue
            windows = [x[:len(x) - _needed(len(x), percent) + len(x) // 20 + 1] for x in sets.values()]
            owner = np.repeat(np.array(list(sets), np.int64), [len(x) for x in windows])
            keys = np.concatenate(windows) * _SCATTER
            order = np.argsort(keys, kind="stable")
            keys, owner = keys[order], owner[order]
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            alone = np.diff(np.append(starts, len(keys))) == 1
            together = ~np.repeat(alone, np.diff(np.append(starts, len(keys))))
            # Set id 0 stands for several sets, which are counted here.
            rows = [(0, b"", np.unique(owner[together], return_counts=True))] if together.any() else []
            keys, owner = keys[starts], np.where(alone, owner[starts], 0)
            ends = np.searchsorted(keys >> shift, np.arange(buckets + 1, dtype=np.uint64))
            places = (keys >> np.uint64(16)).astype("<u4")
            rows += [(bucket, places[a:b].tobytes(), (owner[a:b], None)) for bucket, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in rows], pa.int32()), pa.array([x[1] for x in rows], pa.binary()),
                 pa.array([x[2][0].tobytes() for x in rows], pa.binary()),
                 pa.array([b"" if x[2][1] is None else x[2][1].tobytes() for x in rows], pa.binary())],
                names=["bucket", "keys", "sets", "counts"])

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(list)
        found = []
        for batch in batches:
            for bucket, keys, sets, counts in zip(*(x.to_pylist() for x in batch.columns)):
                sets = np.frombuffer(sets, np.int64)
                if counts:
                    found.append((sets, np.frombuffer(counts, np.int64)))
                else:
                    held[bucket].append((np.frombuffer(keys, "<u4"), sets))
        for parts in held.values():
            keys, sets = (np.concatenate(x) for x in zip(*parts))
            order = np.lexsort((sets, keys))
            keys, sets = keys[order], sets[order]
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            low, high = np.minimum.reduceat(sets, starts), np.maximum.reduceat(sets, starts)
            several = np.repeat((low != high) | (low == 0), np.diff(np.append(starts, len(keys))))
            # A set that several batches hold counts once for each key.
            first = np.append(True, (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1]))
            found.append(np.unique(sets[several & first & (sets != 0)], return_counts=True))
        for sets, counts in found:
            yield pa.RecordBatch.from_arrays([pa.array(sets), pa.array(counts, pa.int64())], names=["set_id", "shared"])

    packed = rows.select("text").mapInArrow(first_ones, "bucket int, keys binary, sets binary, counts binary")
    met = packed.repartition("bucket").mapInArrow(meet, "set_id long, shared long")
    return met.groupBy("set_id").agg(F.sum("shared").alias("shared"))


def _key_bits(keys: DataFrame, bits: int) -> np.ndarray:
    """One bit for each residue of the ``row_key`` values, built in parts; its size is fixed by ``bits``."""
    part_bits = bits // BIT_PARTS

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = defaultdict(lambda: np.zeros(part_bits, bool))
        for batch in batches:
            place = batch.column("place").to_numpy()
            for part in np.unique(place // part_bits).tolist():
                parts[part][place[place // part_bits == part] % part_bits] = True
        for part, marked in parts.items():
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([np.packbits(marked).tobytes()], pa.binary())], names=["part", "bits"])

    places = keys.select(F.pmod("row_key", F.lit(bits)).alias("place"))
    placed = places.repartition(F.floor(F.col("place") / part_bits)).mapInArrow(mark, "part long, bits binary")
    out = np.zeros(bits // 8, np.uint8)
    for row in placed.repartition(DRIVER_READS).toLocalIterator():
        out[row.part * part_bits // 8:(row.part + 1) * part_bits // 8] = np.frombuffer(row.bits, np.uint8)
    return out


def _sets_of(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """(set_id, n, shingles) of the wanted rows, and of few others that share their bits."""
    count = wanted.count()
    bits = min(MAX_BITS, max(1 << 16, 1 << (64 * count).bit_length()))
    marked = rows.sparkSession.sparkContext.broadcast(_key_bits(wanted, bits))

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("row_key").to_numpy() % bits
            hit = marked.value[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1
            for part in text_slices([batch.filter(pa.array(hit.astype(bool)))]):
                sets = [x for x in shingle_sets(part.column("text")) if len(x)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_id(x) for x in sets], pa.int64()), pa.array([len(x) for x in sets], pa.int64()),
                     pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))], names=["set_id", "n", "shingles"])

    found = rows.select("row_key", "text").mapInArrow(collect, "set_id long, n long, shingles array<long>")
    return cut_lineage(found.dropDuplicates(["set_id"]))


def _regions(sets: DataFrame, percent: int) -> DataFrame:
    """(shingle, place, set_id, n, alone): the regions in which each set can meet a similar one.

    ``place`` is that of the shingle in the set's order, from 1; ``alone`` is the share of a set's
    shingles that no other set has.

    Here shingles are ordered by how few sets have them, so passages that many documents share come
    last and make no regions of their own, unless a document consists of little else.
    """
    rows = sets.select("set_id", "n", F.explode("shingles").alias("shingle"))
    shared = rows.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    of_set = (rows.join(shared, "shingle").groupBy("set_id", "n")
              .agg(F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("shared")))
    # Shingles that no other set has come first of all.
    window = (F.col("n") - _needed(F.col("n"), percent) + 1 - (F.col("n") - F.size("shared"))).cast("int")
    return cut_lineage(of_set.where(window > 0).select(
        F.posexplode(F.slice("shared", F.lit(1), window)).alias("after", "first"), "set_id", "n", F.size("shared").alias("n_shared"))
        .select(F.col("first.shingle").alias("shingle"), (F.col("n") - F.col("n_shared") + F.col("after") + 1).alias("place"),
                "set_id", "n", (1 - F.col("n_shared") / F.col("n")).alias("alone")))


def _distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``common`` and ``union`` sizes to (a, b) pairs of set ids."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    # Very many sets may share one pivot, so rows meet it before they carry shingles of their own.
    return (pairs.join(right, "b").join(left, "a").withColumn("common", common)
            .withColumn("union", F.size("sa") + F.size("sb") - F.col("common")).drop("sa", "sb"))


def _measured_cells(regions: DataFrame, sets: DataFrame, similar: F.Column) -> tuple[DataFrame, DataFrame]:
    """Distances of sets to the pivots of their cells, and the regions that these leave undecided."""
    members, measured = regions, None
    for turn in range(PIVOT_ROUNDS):
        # The pivot is the member with the fewest shingles of its own: of copies that were each changed
        # a little, it is the one nearest to all. Each round takes another.
        used = (measured if turn else regions.select(F.col("set_id").alias("b")).limit(0)).select(F.col("b").alias("set_id")).distinct()
        drawn = F.struct(F.coalesce("used", F.lit(0)).alias("used"), "alone", F.xxhash64("set_id").alias("draw"), F.col("set_id").alias("pivot"))
        pivots = (members.join(used.withColumn("used", F.lit(1)), "set_id", "left").groupBy("shingle")
                  .agg(F.min(drawn).alias("drawn"), F.count("*").alias("size")).where("size > 1").drop("size"))
        # Each set belongs to the cell of one pivot and measures its distance to it.
        cells = (members.join(pivots, "shingle").groupBy(F.col("set_id").alias("a")).agg(F.min("drawn").alias("home"))
                 .select("a", F.col("home.pivot").alias("b")).where("a <> b"))
        found = stored(_distances(cells, sets), "distances")
        measured = found if measured is None else measured.unionAll(found)
        # A region whose members all hang on one pivot needs no more work.
        near = found.where(similar)
        further = near.select(F.col("a").alias("b"), F.col("b").alias("c"))
        hung = near.join(further, "b", "left").select(F.col("a").alias("set_id"), F.coalesce("c", "b").alias("hangs_on"))
        hangs_on = F.coalesce("hangs_on", "set_id")
        undecided = (members.join(hung, "set_id", "left").groupBy("shingle")
                     .agg(F.min(hangs_on).alias("low"), F.max(hangs_on).alias("high")).where("low <> high").select("shingle"))
        members = stored(members.join(undecided, "shingle"), "undecided")
        if members.isEmpty():
            break
    return measured, members


def _labels(regions: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(set_id, label) of all sets in regions: equal for those that a chain of similar pairs connects."""
    similar = 100 * F.col("common") >= percent * F.col("union")
    measured, members = _measured_cells(regions, sets, similar)
    labels = component_labels(measured.where(similar).select("a", "b")).withColumnRenamed("node", "set_id")
    labels = stored(regions.select("set_id").distinct().join(labels, "set_id", "left")
                    .select("set_id", F.coalesce("label", "set_id").alias("label")), "labels")
    # What is left are sets of different components in one region. Those of the region's largest
    # component are only compared with the others.
    members = stored(members.join(labels, "set_id"), "undecided")
    largest = (members.groupBy("shingle", "label").agg(F.count("*").alias("size")).groupBy("shingle")
               .agg(F.max(F.struct("size", "label")).alias("top"), F.count("*").alias("n_labels"))
               .where("n_labels > 1").select("shingle", F.col("top.label").alias("top")))
    others = members.select("shingle", F.col("set_id").alias("b"), F.col("n").alias("nb"), F.col("place").alias("place_b"), F.col("label").alias("lb"))
    # A similar pair has so much in common that its first common shingle comes early in both.
    least_common = F.ceil(percent * (F.col("n") + F.col("nb")) / (100 + percent))
    early = (F.col("place") <= F.col("n") - least_common + 1) & (F.col("place_b") <= F.col("nb") - least_common + 1)
    pairs = (members.join(largest, "shingle").where("label <> top").join(others, "shingle")
             .where((F.col("label") != F.col("lb")) & early)
             .select(F.least("set_id", "b").alias("a"), F.greatest("set_id", "b").alias("b")).distinct())
    # Triangle inequality: two sets whose distances to a common pivot differ by more than the bound
    # cannot be similar, nor can a pivot and a set whose distance is known to exceed it.
    own = measured.select(F.col("b").alias("set_id"), F.struct(F.col("b").alias("pivot"), F.lit(0.0).alias("away")).alias("mark"))
    marks = (measured.select(F.col("a").alias("set_id"), F.struct(F.col("b").alias("pivot"), (1 - F.col("common") / F.col("union")).alias("away")).alias("mark"))
             .unionAll(own).groupBy("set_id").agg(F.collect_set("mark").alias("marks")))
    marked = (pairs.join(marks.select(F.col("set_id").alias("a"), F.col("marks").alias("ma")), "a", "left")
              .join(marks.select(F.col("set_id").alias("b"), F.col("marks").alias("mb")), "b", "left"))
    bound = 1 - percent / 100 + 1e-9
    apart = F.exists("ma", lambda x: F.exists("mb", lambda y: (x.pivot == y.pivot) & (F.abs(x.away - y.away) > bound)))
    near = _distances(marked.where(~F.coalesce(apart, F.lit(False))).select("a", "b"), sets).where(similar).select("a", "b")
    # These links join whole components.
    joined = near.join(labels.toDF("a", "la"), "a").join(labels.toDF("b", "lb"), "b").select(F.col("la").alias("a"), F.col("lb").alias("b"))
    merged = component_labels(joined).toDF("label", "merged")
    return labels.join(merged, "label", "left").select("set_id", F.coalesce("merged", "label").alias("label"))


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): groups of documents linked by a similarity of ``percent`` or more.

    ``component_id`` is the smallest id that chains of links reach, the document's own included.
    Null, empty and blank texts have no shingles and stay alone. There is one row per row of
    ``docs``; rows that repeat an id are documents of their own, rows without id can link others.

    Documents are points in a metric space, the Jaccard distance of their shingle sets. Equal sets
    are one point. As most texts share nothing and so are equally far from everything, the space is
    first divided by shingles: a document is copied to the regions in which the bound on its distance
    lets a partner appear. Regions then divide themselves by pivot documents, again and again while
    they hold separate groups; cells and the triangle inequality leave few pairs to compare. Results
    are exact but for collisions of 64-bit hashes.
    """
    rows = _with_row_key(docs)
    described = cut_lineage(rows.mapInArrow(_describe, "doc_id long, row_key long, set_id long, n_shingles long"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = _shared_in_window(rows, percent, 1 << (4 * partitions).bit_length())
    points = described.where("set_id is not null").groupBy("set_id").agg(F.min("row_key").alias("row_key"), F.min("n_shingles").alias("n"))
    fewest = F.floor(_needed(F.col("n"), percent) / 20) + 1
    wanted = stored(points.join(shared, "set_id").where(F.col("shared") >= fewest).select("row_key"), "wanted")
    sets = _sets_of(rows, wanted)
    labels = _labels(_regions(sets, percent), sets, percent)
    grouped = (described.join(labels, "set_id", "left")
               .withColumn("group", F.coalesce("label", "set_id")))
    smallest = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("first_id"))
    return grouped.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id"))
