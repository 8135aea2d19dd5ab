"""Parsing of the raw all-text export columns into typed values.

Everything is a native Spark expression (no Python UDF), so cleaning stays
inside whole-stage code generation. Unparseable text becomes NULL instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def blank_to_null(col: Column | str) -> Column:
    """Trimmed text, with an empty result turned into NULL."""
    t = F.trim(_c(col))
    return F.when(t != "", t)


def to_number(col: Column | str) -> Column:
    """Trimmed text read as a decimal number; blank or unparseable gives NULL."""
    return blank_to_null(col).try_cast("decimal(38,10)")


def to_count(col: Column | str) -> Column:
    """Floor of the number in the text, as an int (``'21347.0'`` gives 21347)."""
    return F.floor(to_number(col)).try_cast("int")


def to_money(col: Column | str, precision: int = 10) -> Column:
    """The number rounded half away from zero to cents, ``decimal(precision, 2)``."""
    return F.round(to_number(col), 2).try_cast(f"decimal({precision},2)")


def strip_currency(col: Column | str) -> Column:
    """Trimmed text with one leading ``$`` removed, trimmed again."""
    t = F.trim(_c(col))
    return F.trim(F.when(t.startswith("$"), F.substring(t, 2, 1 << 30)).otherwise(t))


# Raw date shapes, anchored at both ends (``\z`` rather than ``$`` so a
# trailing newline does not pass).
ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"
SLASH_MDY = r"^\d{2}/\d{2}/\d{4}\z"
DASH_DMY = r"^\d{2}-\d{2}-\d{4}\z"
DASH_MDY = DASH_DMY  # the same shape, read month first for ad platforms
MONTH_NAME_DATE = r"^[A-Za-z]+ \d{1,2}, \d{4}\z"
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\z"


def date_by_shapes(col: Column | str, shapes: list[tuple[str, str]]) -> Column:
    """Pick a date format by the text's exact shape; other shapes give NULL.

    ``shapes`` is an ordered list of ``(regex, java date pattern)``. The text
    is not trimmed, and an impossible day (``2023-02-30``) gives NULL.
    """
    c = _c(col)
    out = None
    for regex, fmt in shapes:
        parsed = F.try_to_date(c, fmt)
        out = F.when(c.rlike(regex), parsed) if out is None else out.when(c.rlike(regex), parsed)
    return out


def email_send_date(col: Column | str) -> Column:
    """Email send day: ISO, month-first with slashes, or day-first with dashes."""
    return date_by_shapes(col, [(ISO_DATE, "yyyy-MM-dd"), (SLASH_MDY, "MM/dd/yyyy"),
                                (DASH_DMY, "dd-MM-yyyy")])


def ad_day(col: Column | str) -> Column:
    """Ad day: ISO or month-first with dashes (ad platforms export US order)."""
    return date_by_shapes(col, [(ISO_DATE, "yyyy-MM-dd"), (DASH_MDY, "MM-dd-yyyy")])


def plain_date(col: Column | str) -> Column:
    """A general date reading with surrounding blanks ignored.

    Accepts ISO days, ISO days followed by a time of day (dropped), US
    month-first days with slashes (two digits each) and English ``Month D, YYYY``; anything
    else, or an impossible day, gives NULL.
    """
    t = F.trim(_c(col))
    return (
        F.when(t.rlike(ISO_DATE), t.try_cast("date"))
        .when(t.rlike(ISO_DATETIME), F.substring(t, 1, 10).try_cast("date"))
        .when(t.rlike(SLASH_MDY), F.try_to_date(t, "MM/dd/yyyy"))
        .when(t.rlike(MONTH_NAME_DATE), F.try_to_date(t, "MMMM d, yyyy"))
    )


def title_case(col: Column | str) -> Column:
    """Capital after each non-alphanumeric character, the rest lower case.

    Spark's ``initcap`` only breaks words at spaces (``tik_tok`` would stay
    ``Tik_tok``); splitting after every non-letter, non-digit character
    first gives ``Tik_Tok``.
    """
    pieces = F.split(F.lower(_c(col)), r"(?<=[^\p{L}\p{N}])")
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def is_true_flag(col: Column | str) -> Column:
    """True for TRUE, YES, 1, T or Y (trimmed, any case); everything else is false."""
    return F.coalesce(F.upper(F.trim(_c(col))).isin("TRUE", "YES", "1", "T", "Y"), F.lit(False))
