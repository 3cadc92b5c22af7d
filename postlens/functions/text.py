"""Column expressions for post text, creation times and export rendering."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the archive keeps: Unicode letters, numbers and separators, the controls
# U+0009-U+000D, U+001C-U+001F and U+0085, and the punctuation # @ / : % . , _ -.
# Everything else (emoji, U+FE0F, U+200D, combining marks, other punctuation) is deleted.
DROPPED_CHARACTERS = r"[^\p{L}\p{N}\p{Z}\x09-\x0D\x1C-\x1F\x85#@/:%.,_-]"

# Shape of the service's creation time: 'Www Mmm dd HH:mm:ss +hhmm yyyy'.
CREATED_AT_SHAPE = r"^[A-Za-z]{3} [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"
# Parse pattern for the part after the weekday, which is not checked.
CREATED_AT_PATTERN = "MMM dd HH:mm:ss Z yyyy"

# Unicode white space: the controls U+0009-U+000D, U+001C-U+001F, U+0085 and every \p{Z}.
WHITE_SPACE = r"[\x09-\x0D\x1C-\x1F\x85\p{Z}]"
WEB_ADDRESS = "(?i)https?://" + WHITE_SPACE.replace("[", "[^", 1) + "*"
BLANK_TEXT = "^" + WHITE_SPACE + "*$"

NOT_AVAILABLE = "N/A"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Delete characters outside the kept set, then turn each line feed into one space."""
    return flatten_newlines(F.regexp_replace(_col(c), DROPPED_CHARACTERS, ""))


def flatten_newlines(c) -> Column:
    """Replace each U+000A with a space; carriage returns and tabs stay, nothing is trimmed."""
    return F.translate(_col(c), "\n", " ")


def parse_created_at(c) -> Column:
    """Parse 'Www Mmm dd HH:mm:ss +hhmm yyyy' into a UTC timestamp; null when unparseable.

    The weekday is not checked. Impossible dates and times give null, never a rolled-over value.
    """
    c = _col(c)
    parsed = F.try_to_timestamp(F.substring(c, 5, 64), F.lit(CREATED_AT_PATTERN))
    return F.when(c.rlike(CREATED_AT_SHAPE), parsed)


def is_blank(c) -> Column:
    """True when the string is null or holds only (Unicode) white space."""
    c = _col(c)
    return c.isNull() | c.rlike(BLANK_TEXT)


def format_day(c) -> Column:
    """Calendar day of a timestamp as yyyy-MM-dd (UTC session)."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def previous_day(c) -> Column:
    """The calendar day before a yyyy-MM-dd string, in the same form."""
    return F.date_format(F.date_sub(F.to_date(_col(c), "yyyy-MM-dd"), 1), "yyyy-MM-dd")


def build_search_query(keyword, cursor_day) -> Column:
    """'<keyword> until:<yyyy-MM-dd>', the backwards search string."""
    return F.concat(_col(keyword), F.lit(" until:"), _col(cursor_day))


def or_not_available(c) -> Column:
    """'N/A' for a null or empty string, else the value verbatim."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(NOT_AVAILABLE)).otherwise(c)


def hashtags_literal(c) -> Column:
    """Render a tag list as ['a', 'b'], or 'N/A' when it is null or empty."""
    c = _col(c)
    quoted = F.transform(
        c, lambda x: F.when(x.isNull(), F.lit("None")).otherwise(F.concat(F.lit("'"), x, F.lit("'")))
    )
    rendered = F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))
    return F.when(c.isNull() | (F.size(c) == 0), F.lit(NOT_AVAILABLE)).otherwise(rendered)


def parent_literal(c) -> Column:
    """A parent post id as its decimal digits, or 'N/A'."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(NOT_AVAILABLE)).otherwise(c.cast("string"))


def words(c) -> Column:
    """The runs of letters and numbers in a text, in lower case and order; web addresses have none."""
    runs = F.regexp_extract_all(F.regexp_replace(_col(c), WEB_ADDRESS, ""), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.transform(runs, F.lower)


def quoted_id(c) -> Column:
    """Id of the quoted post in a reference like ``<Tweet id="5">``.

    Null for any other text, and for numbers beyond a signed 64-bit integer.
    """
    return F.regexp_extract(_col(c), r'\A<Tweet id="([0-9]+)">\z', 1).try_cast("long")


def normalize_name(c) -> Column:
    """Trim, collapse inner white space, lower-case and NFC-normalise a name; empty gives null."""
    collapsed = F.trim(F.regexp_replace(_col(c), WHITE_SPACE + "+", " "))
    normalized = nfc(F.lower(collapsed))
    return F.when(normalized == "", F.lit(None).cast("string")).otherwise(normalized)


_NFC = None


def nfc(c) -> Column:
    """Unicode NFC form of a string column.

    Spark SQL has no Unicode normaliser, so this one step runs as an Arrow-batched pandas UDF.
    """
    global _NFC
    if _NFC is None:

        @F.pandas_udf("string")
        def nfc_batch(s: pd.Series) -> pd.Series:
            import unicodedata

            return s.map(lambda v: v if v is None else unicodedata.normalize("NFC", v))

        # Non-deterministic, so the optimizer never copies the call into inferred or pushed-down
        # filters, where it would run on rows it was meant to skip.
        _NFC = nfc_batch.asNondeterministic()
    return _NFC(_col(c))
