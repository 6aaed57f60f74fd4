"""JSON Lines impressions: typed parsing with malformed lines kept and marked."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.schema import IMPRESSION_JSON_SCHEMA, PAYLOAD_COLUMNS

CORRUPT = "corrupt"

_PARSE_SCHEMA = T.StructType(IMPRESSION_JSON_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType())])
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false",
                  "allowNonNumericNumbers": "false"}
_TEXT_FIELDS = [f.name for f in IMPRESSION_JSON_SCHEMA.fields if isinstance(f.dataType, T.StringType)]


def is_blank(c: Column) -> Column:
    """True for empty text or text of white space only."""
    return c.rlike(r"^\s*$")


def single_json_value(c: Column) -> Column:
    """True when the text holds exactly one JSON value (``{..}{..}`` does not).

    Wrapping the text in brackets turns it into an array whose top-level elements are
    counted by tokenising only; anything but one well-formed element gives false. A text that
    closes the bracket itself can't also have two elements once another is added.
    """
    def elements(more: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), c, F.lit(more)))

    return F.coalesce((elements("]") == 1) & (elements(",0]") == 2), F.lit(False))


def _holds_structure(payload: Column, name: str) -> Column:
    """Whether a text field was given an object or an array, whose JSON text the parser would keep."""
    kind = F.schema_of_variant(F.variant_get(F.try_parse_json(payload), f"$.{name}", "variant"))
    return F.coalesce(F.when(F.col(f"_j.{name}").rlike(r"^[{\[]"), kind.rlike("^(OBJECT|ARRAY)")), F.lit(False))


_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?\d[\d.eE+-]*+"


def _nested(depth: int) -> str:
    """Pattern of an object or array that holds up to ``depth`` further levels."""
    inner = "|" + _nested(depth - 1) if depth else ""
    return rf'[{{\[](?:[^"{{}}\[\]]++|{_STRING}{inner})*+[}}\]]'


def _as_written(payload: Column, name: str) -> Column:
    """A text field's value; a JSON number keeps the digits of the payload, where the parser would give 1.5 for 1.50.

    Only values with a point or an exponent are looked up, among the members of the outermost object.
    """
    parsed = F.col(f"_j.{name}")
    value = rf'(?:{_STRING}|[^"{{}}\[\],\s]++|{_nested(3)})'
    member = rf'^\s*+\{{(?:\s*+{_STRING}\s*+:\s*+{value}\s*+,)*\s*+"{name}"\s*+:\s*+({_NUMBER})\s*+[,}}]'
    written = F.regexp_extract(payload, member, 1)
    # The search stands in a branch of its own: as part of a condition it would run for every message.
    return F.when(parsed.rlike(r"^-?\d+(\.\d+)?(E-?\d+)?$") & parsed.rlike("[.E]"),
                  F.when(written != "", written).otherwise(parsed)).otherwise(parsed)


def parse_payloads(messages: DataFrame, payload: str = "payload",
                   keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Parse one JSON object per message into the declared impression fields.

    Blank payloads give no row. A payload that is not one JSON object (two objects on
    one line included) gives all-null fields; a field of the wrong JSON type is null while the others are kept. In both
    cases ``corrupt`` holds the payload, otherwise it is null. JSON numbers and booleans
    in text fields keep their JSON text. Parsing is a per-row expression, so it runs in
    parallel on every partition with no shuffle.
    """
    parsed = F.from_json(F.col(payload), _PARSE_SCHEMA, _PARSE_OPTIONS).alias("_j")
    rows = messages.where(~is_blank(F.col(payload))).select(
        *keep, F.col(payload).alias("_payload"), single_json_value(F.col(payload)).alias("_one"), parsed)
    odd = {name: _holds_structure(F.col("_payload"), name) for name in _TEXT_FIELDS}
    fields = [F.when(F.col("_one") & ~odd[name], _as_written(F.col("_payload"), name)).alias(name) if name in odd
              else F.when(F.col("_one"), F.col(f"_j.{name}")).alias(name) for name in PAYLOAD_COLUMNS]
    any_odd = reduce(lambda a, b: a | b, odd.values())
    corrupt = (F.when(F.col("_j").isNull() | ~F.col("_one") | any_odd, F.col("_payload"))
               .otherwise(F.col(f"_j.{CORRUPT}")))
    return rows.select(*keep, *fields, corrupt.alias(CORRUPT))


def read_impressions_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files of impressions with the declared schema; bad lines are marked."""
    return spark.read.schema(_PARSE_SCHEMA).options(**_PARSE_OPTIONS).json(path)


def malformed_messages(messages: DataFrame, payload: str = "payload",
                       keep: tuple[str, ...] = ("msg_offset", "received_at")) -> DataFrame:
    """Messages whose payload is non-blank and not a well-typed JSON object, unchanged."""
    return parse_payloads(messages, payload, (*keep, payload)).where(F.col(CORRUPT).isNotNull()).select(*keep, payload)
