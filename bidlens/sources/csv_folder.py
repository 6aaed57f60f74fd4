"""CSV folders with a header row that read back losslessly as text.

Writing keeps leading and trailing spaces, quotes with doubled quotes, writes null as
an empty field and the empty string as ``""``. Reading back uses the mirror options, so
null and empty text stay apart. Each task writes its own part file; nothing is
funnelled through one task unless ``num_files`` asks for it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMON = {"header": "true", "ignoreLeadingWhiteSpace": "false",
           "ignoreTrailingWhiteSpace": "false", "escape": '"', "quote": '"'}


def _null_mark() -> str:
    """What the reader puts for unquoted empty fields: new each time, so no text equals it."""
    return uuid.uuid4().hex


def plain_number(c: Column) -> Column:
    """A double as its shortest round-trip decimal without an exponent; other values as Spark casts them.

    1.25E10 becomes 12500000000.0 and 1.0E-5 becomes 0.00001: the point is moved within the text.
    """
    text = c.cast("string")
    sign, lead, rest, power = (F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i) for i in range(1, 5))
    digits = F.concat(lead, F.when(rest != "0", rest).otherwise(F.lit("")))
    places = power.try_cast("int")
    large = F.concat(F.rpad(F.substring(digits, F.lit(1), places + 1), places + 1, "0"), F.lit("."),
                     F.when(F.length(digits) > places + 1, F.substring(digits, places + 2, F.length(digits))).otherwise(F.lit("0")))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -places - 1), digits)
    return F.when(places.isNull(), text).otherwise(F.concat(sign, F.when(places > 0, large).otherwise(small)))


def _flat(df: DataFrame) -> DataFrame:
    """CSV holds only scalars: arrays, maps and structs become their JSON text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f"`{f.name}`")).alias(f.name))
        elif isinstance(f.dataType, T.DoubleType):
            cols.append(plain_number(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, num_files: int | None = None, overwrite: bool = False) -> None:
    """Write ``df`` as a CSV folder with a header row.

    ``overwrite`` replaces what is at ``path``; it is meant for folders the caller has
    just created for this run. Otherwise an existing ``path`` is an error, never deleted.
    """
    out = _flat(df)
    if num_files:
        out = out.coalesce(num_files)
    out.write.mode("overwrite" if overwrite else "errorifexists").options(**_COMMON).csv(path)


def read_csv_as_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a folder written by ``write_csv`` with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.options(**_COMMON).option("nullValue", _null_mark()).option("emptyValue", "")
            .option("multiLine", "true").schema(schema).csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a folder written by ``write_csv`` with a declared schema (a StructType or DDL text)."""
    return (spark.read.options(**_COMMON).option("nullValue", _null_mark()).option("emptyValue", "")
            .option("multiLine", "true").schema(schema).csv(path))
