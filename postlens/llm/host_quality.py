"""Quality rules judged per host: failure rates shrunk towards all hosts, joined back to documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import Words, covered, text_slices, window_hashes, windows_inside
from postlens.llm.storage import stored
from postlens.session import cut_lineage

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
MAX_SYMBOLS_PER_100_WORDS = 50
MAX_DUPLICATE_LINES_PERCENT = 50
# A host goes when over half of its documents are expected to break the rules.
MAX_HOST_FAILURE_RATE = 0.5
# What is usual for all hosts weighs at least as much as this many documents of one.
MIN_PRIOR_DOCUMENTS = 10
# Characters that mark tables, markup and mojibake rather than prose.
SYMBOLS = "#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS.encode())] = True
_BLANKS = " \t\n\r\x0b\x0c"


def _duplicate_lines(text: str | None) -> tuple[int, int]:
    lines = [line for line in (text or "").split("\n") if line.strip(_BLANKS)]
    return len(lines), len(lines) - len(set(lines))


def text_measures(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """The ``MEASURES`` of each text."""
    words = Words(texts)
    # Continuation bytes (10xxxxxx) do not begin a code point.
    letters = ~words.blank & ((words.data & 0xC0) != 0x80)
    windows = window_hashes(words.hashes(), REPEAT_WINDOW)
    inside = np.flatnonzero(windows_inside(words.bounds, REPEAT_WINDOW, len(windows)))
    owner = np.searchsorted(words.bounds, inside, "right") - 1
    order = np.lexsort((windows[inside], owner))
    at, of = windows[inside][order], owner[order]
    same = (at[1:] == at[:-1]) & (of[1:] == of[:-1])
    repeated = np.zeros(len(windows), bool)
    repeated[inside[order[1:][same]]] = True
    repeated[inside[order[:-1][same]]] = True
    lines = np.array([_duplicate_lines(x) for x in texts.to_pylist()], np.int64).reshape(-1, 2)
    return (
        np.diff(words.bounds),
        words.per_text(letters, words.offsets),
        words.per_text(_SYMBOL[words.data], words.offsets),
        lines[:, 0],
        lines[:, 1],
        words.per_text(covered(repeated, REPEAT_WINDOW, len(words.starts)), words.bounds),
    )


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        measures = text_measures(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("host"), *(pa.array(x, pa.int64()) for x in measures)],
            names=["doc_id", "host", *MEASURES])


def measure_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measure every whole text; one row per row of ``docs`` with its id and ``host``.

    A null, empty or blank text measures 0 throughout. Columns other than the id, text and host
    are not carried along, so their names cannot clash.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(host).cast("string").alias("host"),
                       F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_measure, "doc_id long, host string, " + ", ".join(f"{x} long" for x in MEASURES))


def base_rule_failed(n_words: F.Column | np.ndarray, n_repeat_words: F.Column | np.ndarray) -> F.Column | np.ndarray:
    """Whether texts are too short or too repetitive, for columns and arrays alike."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def with_rule_failures(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` (too short or repetitive) and ``rule_failed`` (any rule broken)."""
    base = base_rule_failed(F.col("n_words"), F.col("n_repeat_words"))
    symbols = 100 * F.col("n_symbols") > MAX_SYMBOLS_PER_100_WORDS * F.col("n_words")
    lines = 100 * F.col("n_dup_lines") > MAX_DUPLICATE_LINES_PERCENT * F.col("n_lines")
    return measured.withColumn("base_failed", base).withColumn("rule_failed", base | symbols | lines)


def host_verdicts(failures: DataFrame) -> DataFrame:
    """One row per host: documents, failures, failure rate after shrinking, and whether it is kept.

    A Beta prior is fitted to the hosts' failure rates by the method of moments, weighted by size.
    A host of few documents is so judged mostly by what is usual, one of many by its own rate.
    With one host, or equal rates everywhere, the prior weighs as much as all documents of an
    average host. Documents without a host form one host of their own.
    """
    hosts = failures.groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(F.col("rule_failed").cast("long")).alias("n_failed"))
    total = hosts.agg(
        F.sum("n_docs").alias("docs"), F.sum("n_failed").alias("failed"), F.count("*").alias("hosts"),
        F.sum(F.col("n_failed") * F.col("n_failed") / F.col("n_docs")).alias("square")).first()
    docs = total.docs or 1
    mean, size, noise = (total.failed or 0) / docs, docs / max(total.hosts, 1), total.hosts / docs
    # Variance between hosts: what is left of the observed one after binomial noise.
    between = ((total.square or 0) / docs - mean**2 - mean * (1 - mean) * noise) / (1 - noise) if noise < 1 else 0
    strength = max(MIN_PRIOR_DOCUMENTS, min(mean * (1 - mean) / between - 1, size) if between > 0 else size)
    rate = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return hosts.select("host", "n_docs", "n_failed", rate.alias("failure_rate"), (rate <= MAX_HOST_FAILURE_RATE).alias("host_kept"))


def _rule_failures(docs: DataFrame, host: str) -> DataFrame:
    return cut_lineage(with_rule_failures(measure_documents(docs, host)))


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measure documents, judge their hosts, and join the verdicts back.

    Returns one row per row of ``docs``: id, host, measures, ``base_failed``, ``rule_failed``,
    the host's ``failure_rate`` and ``kept``, which is false when the document fails the base rules
    or its host is rejected. An empty table gives no rows.
    """
    failures = _rule_failures(docs, host)
    verdicts = host_verdicts(failures).withColumnRenamed("host", "judged_host")
    joined = failures.join(verdicts, F.col("host").eqNullSafe(F.col("judged_host")), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & F.col("host_kept")).drop("judged_host", "n_docs", "n_failed", "host_kept")


def keep_good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, with all their columns.

    Texts are measured a second time instead of being shuffled: only the table of rejected hosts
    meets the documents.
    """
    def pass_base_rules(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            measures = dict(zip(MEASURES, text_measures(batch.column("text"))))
            yield batch.filter(pa.array(~base_rule_failed(measures["n_words"], measures["n_repeat_words"])))

    verdicts = host_verdicts(_rule_failures(docs, host))
    # Stored, so that Spark knows its size and broadcasts it only when it is small.
    rejected = stored(verdicts.where(~F.col("host_kept")).select(F.col("host").alias("rejected_host")), "rejected-hosts")
    kept = docs.mapInArrow(pass_base_rules, docs.schema)
    return kept.join(rejected, kept[host].cast("string").eqNullSafe(rejected["rejected_host"]), "left_anti")
