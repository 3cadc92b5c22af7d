"""Personal data in texts, also when disguised: detection on normalised text, spans in the source."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import text_slices

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number is only tried from its first digit: later ones could not match either.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like Latin ones.
LOOKALIKES = dict(zip(
    "авеорсухіѕјһԁԛԝӏАВЕКМНОРСТХІЅЈ" "οανικρυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "օսո",
    "abeopcyxisjhdqwlABEKMHOPCTXISJ" "oavikpuABEZHIKMNOPTYX" "oun"))


class _Usual(dict):
    """ASCII forms of single characters for ``str.translate``, looked up when first met.

    Beside look-alikes these are the digits of all scripts, and letters and signs that differ from
    ASCII ones only in font or width.
    """

    def __missing__(self, code: int) -> int | str:
        char = chr(code)
        kind, _, plain = unicodedata.decomposition(char).partition(" ")
        if code < 128:
            usual = code
        elif char in LOOKALIKES:
            usual = LOOKALIKES[char]
        elif unicodedata.decimal(char, None) is not None:
            usual = str(unicodedata.decimal(char))
        elif kind in ("<font>", "<wide>") and " " not in plain and int(plain, 16) < 128:
            usual = int(plain, 16)
        else:
            usual = code
        self[code] = usual
        return usual


_USUAL = _Usual()
_INVISIBLE = "\u200b\u200c\u200d\u2060\ufeff"

DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5",
               "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_AT = r"(?<!\s)\s*+[\[({<]\s*+(?:at|@)\s*+[\])}>]\s*+"
_DOT = r"(?<!\s)\s*+[\[({<]\s*+(?:dot|\.)\s*+[\])}>]\s*+"
_DOT_WORD = r"(?<=\w)\s++dot\s++(?=\w)"
# Ends of spoken host names. In running prose, other words after "dot" are just words.
SPOKEN_ENDINGS = ("com", "org", "net", "edu", "gov", "mil", "int", "info", "biz", "name", "dev", "app", "io", "ai", "co", "tv", "eu", "uk",
                  "us", "ca", "au", "nz", "ie", "de", "at", "ch", "fr", "be", "nl", "lu", "es", "pt", "it", "gr", "pl", "cz", "sk", "hu", "ro",
                  "bg", "dk", "se", "no", "fi", "ee", "lv", "lt", "ru", "ua", "tr", "il", "in", "cn", "jp", "kr", "tw", "hk", "sg", "br", "mx",
                  "ar", "cl", "pe", "za", "ng", "ke", "eg", "example", "test")
_ENDING = rf"(?:{'|'.join(SPOKEN_ENDINGS)})(?![^\W_])"
# Letters around a spelled digit make it part of another word.
_DIGIT = rf"(?<![^\W\d])(?ai:{'|'.join(DIGIT_WORDS)})(?![^\W\d]|@)"
# What is rewritten before detection, each by itself. A plain "at" is one of an address only when the
# name after it has a bracketed dot, or "dot" before a usual ending: neither "available at example.com"
# nor "look at example dot product" is an address.
_MARKS = re.compile(
    rf"(?P<at>{_AT}|(?<=[\w.%+-])\s++at\s++(?=[\w-]++(?:\.[\w-]++)*+(?:{_DOT}[\w-]|(?:{_DOT_WORD}[\w-]++)*?{_DOT_WORD}{_ENDING}))"
    rf"|(?<=[^\W_])(?P<joint>[_-])at(?P=joint)(?=[^\W_]++(?:(?P=joint)dot(?P=joint)[^\W_]++)*?(?P=joint)dot(?P=joint){_ENDING}))"
    rf"|(?P<dot>{_DOT}|{_DOT_WORD}|(?<=[^\W_])(?P<link>[_-])dot(?P=link)(?=[^\W_]))|(?P<invisible>[{_INVISIBLE}]+)", re.IGNORECASE)
# Texts without any of these have no marks to rewrite, unless they hold a dot as a word or invisible characters.
_BRACKETED = re.compile(r"[\[({<]\s*+(?:at|dot|@|\.)\s*+[\])}>]", re.IGNORECASE)
_NUMBERS = re.compile(rf"(?:(?<!\w)(?ai:plus)\s++)?(?:{_DIGIT}|[0-9]++)(?:[\s,-]*+(?:{_DIGIT}|[0-9]++))*+")
_NUMBER_PARTS = re.compile(rf"(?P<plus>(?ai:plus)\s++)|(?P<digit>{_DIGIT})|(?P<gap>[\s,-]++)|[0-9]++")
# A spelled digit counts only beside another digit.
_BETWEEN = " \t\r\n,.()-"
_DIGIT_AFTER = re.compile(rf"[\s,.()-]*+(?:[0-9]|{'|'.join(DIGIT_WORDS)})")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """The check-digit test of payment card numbers."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        # The match around this @ begins where the run of name characters before it begins.
        start = at
        while start > end and _LOCAL_PART.fullmatch(text, start - 1, start):
            start -= 1
        match = _EMAIL.match(text, start) if start < at else None
        if match:
            end = match.end()
            yield "email", start, end
        at = text.find("@", max(end, at + 1))


def find_plain(text: str) -> list[Span]:
    """Undisguised spans (kind, start, end) by start, then kind; leftmost and non-overlapping per kind."""
    spans = list(_emails(text))
    for match in _IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in match[0].split(".")):
            spans.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, match[0])) <= 15:
            spans.append(("phone", *match.span()))
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0])))


class Rewritten:
    """A text after edits (start, end, new character or none), with the way back to places before them."""

    def __init__(self, text: str, edits: Iterable[tuple[int, int, str]]):
        parts: list[str] = []
        # Of each piece: its place here, its begin before, and its end before if it is a new character.
        self.at, self.starts, self.ends = [0], [0], [0]
        done = at = 0
        for start, end, new in edits:
            parts += [text[done:start], new]
            at += start - done
            if new:
                self._add(at, start, end)
                at += 1
            self._add(at, end, 0)
            done = end
        self.text = "".join([*parts, text[done:]])

    def _add(self, at: int, start: int, end: int) -> None:
        self.at.append(at)
        self.starts.append(start)
        self.ends.append(end)

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The span before the edits."""
        first, last = bisect_right(self.at, start) - 1, bisect_right(self.at, end - 1) - 1
        return self.starts[first] + start - self.at[first], self.ends[last] or self.starts[last] + end - self.at[last]


def _marks(text: str, lower: str) -> Iterator[tuple[int, int, str]]:
    """Edits that write "at" and "dot" as characters and drop invisible ones."""
    if "dot" in lower or _BRACKETED.search(text) or not text.isascii() and any(x in text for x in _INVISIBLE):
        for match in _MARKS.finditer(text):
            yield *match.span(), "@" if match["at"] else "." if match["dot"] else ""


def _has_spelled_numbers(lower: str) -> bool:
    for word in ("plus", *DIGIT_WORDS):
        at = lower.find(word)
        while at >= 0:
            before = at - 1
            while before >= 0 and (lower[before] in _BETWEEN or lower[before].isspace()):
                before -= 1
            if before >= 0 and "0" <= lower[before] <= "9" or _DIGIT_AFTER.match(lower, at + len(word)):
                return True
            at = lower.find(word, at + 1)
    return False


def _numbers(text: str) -> Iterator[tuple[int, int, str]]:
    """Edits that write spelled digits as such; those in a row are joined, other gaps beside them become one space."""
    if not _has_spelled_numbers(text.lower()):
        return
    for match in _NUMBERS.finditer(text):
        parts = list(_NUMBER_PARTS.finditer(text, *match.span()))
        if not any(x["digit"] or x["plus"] for x in parts):
            continue
        for i, part in enumerate(parts):
            if part["digit"]:
                yield *part.span(), DIGIT_WORDS[part["digit"].lower()]
            elif part["plus"]:
                yield *part.span(), "+"
            elif part["gap"]:
                yield *part.span(), "" if parts[i - 1]["digit"] and parts[i + 1]["digit"] else " "


def find_spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    """All spans as (kind, start, end, disguised), positions in code points of ``text``.

    A disguised span is listed when it reaches beyond the plain ones of its kind, which stay.
    """
    text = text or ""
    plain = find_plain(text)
    spans = [(*x, False) for x in plain]
    usual = text if text.isascii() else text.translate(_USUAL)
    marks = Rewritten(usual, _marks(usual, usual.lower()))
    digits = Rewritten(marks.text, _numbers(marks.text))
    if digits.text != text:
        for kind, start, end in find_plain(digits.text):
            start, end = marks.source(*digits.source(start, end))
            if not any(k == kind and a <= start and end <= b for k, a, b in plain):
                spans.append((kind, start, end, True))
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0])))


SPANS_TYPE = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))


def find_private_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): e-mail and IP addresses, card and phone numbers of every whole text.

    Spans count code points, end exclusive. ``disguised`` marks those found only after undoing
    look-alike letters, spelled digits, and "at" and "dot" written as words. Null and empty texts
    have none. One row per row of ``docs``; other columns are not carried along.
    """
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            spans = [[dict(zip(("kind", "start", "end", "disguised"), x)) for x in find_spans(text)]
                     for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, _SPANS)], names=["doc_id", "spans"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(find, f"doc_id long, spans {SPANS_TYPE}")


def redact(text: str | None) -> str | None:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    if text is None:
        return None
    out, done = [], 0
    for kind, start, end, _ in find_spans(text):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all other columns and rows stay as they are."""
    def replace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            place = batch.schema.get_field_index("text")
            texts = pa.array([redact(x) for x in batch.column(place).to_pylist()], batch.schema.field(place).type)
            yield batch.set_column(place, batch.schema.field(place), texts)

    return docs.mapInArrow(replace, docs.schema)
