"""Fill-in-the-middle examples: cut texts in three and move the middle to the end."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import text_slices

# Marks before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

EXAMPLES = "doc_id long, text string, n_units long, form string, prefix_chars long, middle_chars long"


class CodePoints:
    """Converts positions in UTF-8 data between bytes and code points.

    Only characters of several bytes are listed, with the bytes in excess of one per character up to
    them. Between them, positions differ by that excess.
    """

    def __init__(self, data: np.ndarray):
        at = np.flatnonzero(data >= 0xC0)
        lead = data[at]
        self.excess = np.zeros(len(at) + 1, np.int64)
        np.cumsum(1 + (lead >= 0xE0).astype(np.int8) + (lead >= 0xF0), out=self.excess[1:])
        self.at_byte, self.at_char = at, at - self.excess[:-1]

    def chars(self, position: np.ndarray) -> np.ndarray:
        """Code points before each byte position, which must be a border between characters."""
        return position - self.excess[np.searchsorted(self.at_byte, position)]

    def bytes(self, position: np.ndarray) -> np.ndarray:
        """Bytes before each code-point position."""
        return position + self.excess[np.searchsorted(self.at_char, position)]


class LineUnits:
    """Lines as units: each ends after its line feed, or with its text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, points: CodePoints):
        self.breaks = np.flatnonzero(data == 10) + 1
        self.first, last = np.searchsorted(self.breaks, offsets[:-1], "right"), np.searchsorted(self.breaks, offsets[1:], "right")
        self.full, self.begin, self.end = last - self.first, offsets[:-1], offsets[1:]
        closed = np.where(self.full > 0, np.append(self.breaks, 0)[last - 1], self.begin)
        self.count = self.full + (closed < self.end)

    def cut(self, units: np.ndarray) -> np.ndarray:
        """Byte position after the first ``units`` lines of each text."""
        inside = (units > 0) & (units <= self.full)
        after = np.append(self.breaks, 0)[np.where(inside, self.first + units - 1, 0)]
        return np.where(units == 0, self.begin, np.where(inside, after, self.end))


class CharacterUnits:
    """Code points as units."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, points: CodePoints):
        self.points, borders = points, points.chars(offsets)
        self.begin, self.count = borders[:-1], np.diff(borders)

    def cut(self, units: np.ndarray) -> np.ndarray:
        """Byte position after the first ``units`` code points of each text."""
        return self.points.bytes(self.begin + units)


UNITS = {"lines": LineUnits, "characters": CharacterUnits}


def _draws(seed: int) -> list[Column]:
    """Four whole numbers from 0 to 2**32 - 1 per document, fixed by the seed and the id."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i + 1}") for i in range(4)]


def fill_in_middle(docs: DataFrame, unit: str = "lines", percent: int = 100, suffix_first_percent: int = 50,
                   seed: int = 7, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """One training example per row of ``docs``: id, ``text``, number of units, form, and lengths in code points.

    Two cuts between units (``lines`` or ``characters``), drawn from the id, divide the whole text into prefix,
    middle and suffix; any of them may be empty. The form ``psm`` puts the prefix first, ``spm`` the
    suffix; the middle comes last. A text is left ``plain``, without lengths, if it is empty, contains a marker,
    or isn't among the ``percent`` chosen. A null text counts as empty, and a missing id as one id. Repeated rows
    give equal examples. Other columns are not carried along.
    """
    units_of, (before_prefix, before_suffix, before_middle) = UNITS[unit], [x.encode() for x in markers]

    def rearrange(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = pc.fill_null(batch.column("text"), "").cast(pa.large_binary())
            _, offsets, body = texts.buffers()
            offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
            body = memoryview(body or b"")[offsets[0]:offsets[-1]]
            data, offsets = np.frombuffer(body, np.uint8), offsets - offsets[0]
            points = CodePoints(data)
            units = units_of(data, offsets, points)
            one, two, three, four = (batch.column(f"draw{i}").to_numpy() for i in range(1, 5))
            one, two = one % (units.count + 1), two % (units.count + 1)
            first, second = units.cut(np.minimum(one, two)), units.cut(np.maximum(one, two))
            plain = (three % 100 >= percent) | (np.diff(offsets) == 0)
            for marker in markers:
                plain |= pc.match_substring(texts, marker).to_numpy(zero_copy_only=False)
            suffix_first = four % 100 < suffix_first_percent
            out = []
            for begin, a, b, end, whole, turned in zip(
                    *(x.tolist() for x in (offsets[:-1], first, second, offsets[1:], plain, suffix_first))):
                if whole:
                    out.append(body[begin:end])
                    continue
                prefix, suffix = (before_prefix, body[begin:a]), (before_suffix, body[b:end])
                start = (*suffix, *prefix) if turned else (*prefix, *suffix)
                out.append(b"".join((*start, before_middle, body[a:b])))
            form = np.where(plain, PLAIN, np.where(suffix_first, SUFFIX_FIRST, PREFIX_FIRST))
            begin, first, second = (points.chars(x) for x in (offsets[:-1], first, second))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(out, pa.binary()).cast(pa.string()), pa.array(units.count, pa.int64()),
                pa.array(form.tolist(), pa.string()), pa.array(first - begin, pa.int64(), mask=plain),
                pa.array(second - first, pa.int64(), mask=plain)],
                names=["doc_id", "text", "n_units", "form", "prefix_chars", "middle_chars"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *_draws(seed))
    return rows.mapInArrow(rearrange, EXAMPLES)


def restored_text(text: str | Column = "text", form: str | Column = "form",
                  markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that an example was made of."""
    text, form = (F.col(x) if isinstance(x, str) else x for x in (text, form))
    parts = F.split(text, "|".join(re.escape(x) for x in markers), 4)
    return (F.when(form == PREFIX_FIRST, F.concat(F.get(parts, 1), F.get(parts, 3), F.get(parts, 2)))
            .when(form == SUFFIX_FIRST, F.concat(F.get(parts, 2), F.get(parts, 3), F.get(parts, 1))).otherwise(text))
