"""Column expressions for cleaning impressions.

Every function takes and returns a ``pyspark.sql.Column`` built from Spark's
built-in functions, so the work stays inside whole-stage code generation and
no Python runs per row.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidlens.lookups import (
    CLICK_WEIGHT_RATIO,
    FIRST_SECOND,
    FRENCH_CARRIER_CODES,
    FRENCH_MCC_PREFIX,
    INTEREST_VOCABULARY,
    LAST_SECOND,
    MILLISECONDS_FROM,
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_os(c) -> Column:
    """Lower-case an operating-system name and merge every Windows variant into 'windows'.

    No trimming: ' android' stays distinct from 'android'. Null stays null.
    """
    low = F.lower(_col(c))
    return F.when(low.contains("windows"), F.lit("windows")).otherwise(low)


def carrier_name(c, prefix: str = FRENCH_MCC_PREFIX, codes: dict | None = None) -> Column:
    """Map an MCC-MNC network code to a carrier name.

    A code starting with ``prefix`` is looked up by its exact remainder: a listed
    remainder gives its carrier, any other (empty included) gives 'NA'. Codes without
    the prefix, null and the empty string give 'other'.
    """
    codes = FRENCH_CARRIER_CODES if codes is None else codes
    lookup = F.create_map(*chain.from_iterable(
        (F.lit(code), F.lit(name)) for name, mncs in codes.items() for code in mncs))
    c = _col(c)
    rest = F.substring(c, len(prefix) + 1, 1 << 30)
    return (F.when(c.startswith(prefix), F.coalesce(F.try_element_at(lookup, rest), F.lit("NA")))
            .otherwise(F.lit("other")))


def _utc_wall_clock(seconds: Column) -> Column:
    """Epoch seconds as a TIMESTAMP_NTZ holding the UTC wall clock, whatever the session zone."""
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def hour_of_day(c, tz: str = "UTC") -> Column:
    """Two-digit local hour ('00' to '23') in ``tz`` of an epoch-seconds value.

    Millisecond values are still read as seconds. Null gives null. In UTC the hour is
    pure arithmetic; other zones go through ``convert_timezone`` on a zone-free
    timestamp, so the session time zone never matters.
    """
    c = _col(c)
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        hour = F.pmod(F.floor(c / F.lit(3600)), F.lit(24))
    else:
        hour = F.hour(F.convert_timezone(F.lit("UTC"), F.lit(tz), _utc_wall_clock(c)))
    return F.lpad(hour.cast("string"), 2, "0")


def window_start_utc(c, seconds: int = 3600) -> Column:
    """Start, in epoch seconds, of the aligned UTC window of ``seconds`` that contains an epoch-seconds value.

    A whole number, as a timestamp column can't hold every such time: -1 gives -3600 for hours.
    """
    c = _col(c)
    return F.try_subtract(c, F.pmod(c, F.lit(seconds).cast("bigint")))


def event_seconds(c, milliseconds_from: int = MILLISECONDS_FROM) -> Column:
    """Epoch seconds, with values from ``milliseconds_from`` on read as milliseconds and rounded down."""
    c = _col(c).cast("bigint")
    return F.when(c >= F.lit(milliseconds_from), F.call_function("div", c, F.lit(1000))).otherwise(c)


def event_date_utc(c) -> Column:
    """UTC date of an epoch-seconds value; null outside the years 1 to 9999."""
    c = _col(c)
    day = F.floor(F.when(c.between(FIRST_SECOND, LAST_SECOND), c) / F.lit(86400)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), day)


def interest_tokens(c) -> Column:
    """Split a comma-separated interest list into sorted, distinct, upper-cased codes.

    Null counts as empty text. Pieces are kept only when they start with 'IAB' before
    any change, so 'iab2' and ' IAB3' are dropped. Never null.
    """
    pieces = F.split(F.coalesce(_col(c), F.lit("")), ",")
    kept = F.filter(pieces, lambda p: p.startswith("IAB"))
    return F.array_sort(F.array_distinct(F.transform(kept, lambda p: F.upper(p))))


def interest_flags(tokens, vocabulary: list[str] | None = None) -> list[Column]:
    """One 0/1 int column per vocabulary code, named after the code."""
    vocabulary = INTEREST_VOCABULARY if vocabulary is None else vocabulary
    tokens = _col(tokens)
    return [F.array_contains(tokens, code).cast("int").alias(code) for code in vocabulary]


def size_text(c) -> Column:
    """Render a [width, height] array as 'WxH'; anything unusable gives the text 'null'."""
    c = _col(c)
    w, h = F.get(c, 0), F.get(c, 1)
    return F.coalesce(F.concat(w.cast("string"), F.lit("x"), h.cast("string")), F.lit("null"))


def label_to_int(c) -> Column:
    """True gives 1; false and null give 0."""
    return F.when(_col(c).cast("boolean"), F.lit(1)).otherwise(F.lit(0))


def click_weight(label, ratio: float = CLICK_WEIGHT_RATIO) -> Column:
    """Class weight of a row: ``ratio`` for a click (label 1), ``1 - ratio`` otherwise."""
    return F.when(_col(label) == 1, F.lit(ratio)).otherwise(F.lit(1 - ratio))


def prediction_to_bool(c) -> Column:
    """Predicted class as boolean: 0.0 gives false, anything else true."""
    return F.when(_col(c) == 0.0, F.lit(False)).otherwise(F.lit(True))


def split_hash(key, seed: int) -> Column:
    """Unsigned 32-bit number from the first 8 hex digits of md5(seed + ':' + key)."""
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
