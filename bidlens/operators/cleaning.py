"""Cleaning of raw impressions: statistics fitted once, then applied as literals.

Cleaning needs four statistics of the log (rows with a non-null ``os`` only):

* the normalised ``os`` values seen at least ``min_count`` times (others become 'other'),
* the most frequent raw ``network`` (fills null and empty codes),
* the most frequent raw ``type`` (fills null and the 'CLICK' marker),
* the mean ``bidfloor`` (fills null floors).

``statistics_table`` computes all four in one scan and one shuffle of partially
aggregated counts. ``fit_cleaning_statistics`` brings the result to the driver: its
size is bounded by ``rows / min_count`` kept os values plus three rows. Applying the
statistics is then a single projection with no join or shuffle, and scoring reuses
saved statistics so that a row's result never depends on the other rows of its batch.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.functions import (
    carrier_name,
    hour_of_day,
    interest_flags,
    interest_tokens,
    label_to_int,
    normalise_os,
    size_text,
)
from bidlens.lookups import DEFAULT_MIN_COUNT, INTEREST_VOCABULARY

STATISTICS_SCHEMA = T.StructType([
    T.StructField("statistic", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("mean", T.DoubleType()),
])

# Decimal type for exact sums of floor prices (20 integer and 18 fractional digits).
EXACT_SUM_TYPE = "decimal(38,18)"
# Prices from here on, like NaN and infinity, make the mean a plain double one.
EXACT_BELOW = 1e15

STATISTIC_FEATURES = ("os", "network", "type", "bidfloor")

CLEANED_FEATURES = ["os", "network", "appOrSite", "timestamp", "bidfloor", "size", "interests", "label", "type"]


def feature_counts(df: DataFrame, features: tuple[str, ...] = STATISTIC_FEATURES) -> DataFrame:
    """Row counts per (feature, value) of normalised os, raw network and raw type, plus
    one 'bidfloor' row holding the count and sum of non-null floors.

    Input: rows whose ``os`` is not null. One scan; the aggregation combines map-side,
    so a value held by a third of the rows still ships one partial count per task.
    Finite floors are also summed as decimals: that sum is exact in any order, so the
    mean (which becomes a category value once imputed) does not depend on partitioning
    or on stream batch boundaries. Only the columns of ``features`` are read.
    """
    def entry(name: str, value: Column, x: Column) -> Column:
        return F.struct(F.lit(name).alias("feature"), value.cast("string").alias("value"), x.alias("x"))

    no_x = F.lit(None).cast("double")
    entries = {
        "os": lambda: entry("os", normalise_os("os"), no_x),
        "network": lambda: entry("network", F.col("network"), no_x),
        "type": lambda: entry("type", F.col("type"), no_x),
        "bidfloor": lambda: entry("bidfloor", F.lit(None), F.col("bidfloor").cast("double")),
    }
    exploded = df.select(F.inline(F.array(*[entries[name]() for name in features])))
    x = F.col("x")
    finite = ~F.isnan(x) & (F.abs(x) < F.lit(EXACT_BELOW))
    return exploded.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("x_sum"), F.count(x).alias("x_n"),
        F.try_sum(F.when(finite, x.try_cast(EXACT_SUM_TYPE))).alias("x_exact"),
        F.sum(F.when(x.isNotNull() & ~finite, 1).otherwise(0)).alias("x_odd"))


def statistics_from_counts(counts: DataFrame, min_count: int) -> DataFrame:
    """Turn ``feature_counts`` into the statistics table (statistic, value, count, mean)."""
    os_kept = (counts.where((F.col("feature") == "os") & (F.col("n") >= F.lit(min_count)))
               .select(F.lit("os_kept").alias("statistic"), "value", F.col("n").alias("count"),
                       F.lit(None).cast("double").alias("mean")))
    # Most rows first, then the smallest value by code point: the minimum of (-n, value).
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("value")))
    modes = (counts.where(F.col("feature").isin("network", "type") & F.col("value").isNotNull())
             .groupBy("feature").agg(best.alias("best"))
             .select(F.concat(F.col("feature"), F.lit("_mode")).alias("statistic"),
                     F.col("best.value").alias("value"), (-F.col("best.neg_n")).alias("count"),
                     F.lit(None).cast("double").alias("mean")))
    # A global aggregate always yields one row, so an empty log still reports count 0, mean 0.0.
    # NaN, infinite and absurdly large floors, and a sum beyond the decimal range, keep double
    # arithmetic (a NaN makes the mean NaN); otherwise the exact decimal sum is divided in
    # decimal (18 fractional digits) and rounded once.
    exact = F.try_divide(F.try_sum("x_exact"), F.sum("x_n").cast("decimal(20,0)")).cast("double")
    plain = F.try_divide(F.sum("x_sum"), F.sum("x_n"))
    priced = counts.where(F.col("feature") == "bidfloor").agg(
        F.coalesce(F.sum("x_n"), F.lit(0)).cast("bigint").alias("count"),
        F.coalesce(F.when(F.sum("x_odd") > 0, plain).otherwise(exact), plain, F.lit(0.0)).alias("mean"))
    mean = priced.select(F.lit("bidfloor_mean").alias("statistic"), F.lit(None).cast("string").alias("value"),
                         "count", "mean")
    return os_kept.unionByName(modes).unionByName(mean)


def statistics_table(df: DataFrame, min_count: int = DEFAULT_MIN_COUNT,
                     features: tuple[str, ...] = STATISTIC_FEATURES) -> DataFrame:
    """The cleaning statistics of a raw impression log, as a table.

    Rows: 'os_kept' per kept os value with its count; 'network_mode' and 'type_mode'
    (absent when the column has no non-null value); 'bidfloor_mean' with the count of
    non-null floors and their mean (0.0 when there are none).
    """
    counts = feature_counts(df.where(F.col("os").isNotNull()), features)
    return statistics_from_counts(counts, min_count)


@dataclass
class CleaningStatistics:
    """Fitted cleaning statistics, small enough to live on the driver and in a model folder."""

    min_count: int = DEFAULT_MIN_COUNT
    os_kept: dict[str, int] = field(default_factory=dict)
    network_mode: str | None = None
    network_mode_count: int = 0
    type_mode: str | None = None
    type_mode_count: int = 0
    bidfloor_mean: float = 0.0
    bidfloor_count: int = 0

    @classmethod
    def from_rows(cls, rows, min_count: int) -> "CleaningStatistics":
        s = cls(min_count=min_count)
        for r in rows:
            if r["statistic"] == "os_kept":
                s.os_kept[r["value"]] = int(r["count"])
            elif r["statistic"] == "network_mode":
                s.network_mode, s.network_mode_count = r["value"], int(r["count"])
            elif r["statistic"] == "type_mode":
                s.type_mode, s.type_mode_count = r["value"], int(r["count"])
            elif r["statistic"] == "bidfloor_mean":
                s.bidfloor_mean, s.bidfloor_count = float(r["mean"]), int(r["count"])
        return s

    @property
    def floor_fill(self) -> float:
        """The mean floor with ten significant digits, which fills missing floors.

        A filled floor is a category value, so its text must not depend on how the mean was summed.
        """
        return float(f"{self.bidfloor_mean:.10g}")

    def rows(self) -> list[tuple]:
        out = [("os_kept", v, n, None) for v, n in sorted(self.os_kept.items())]
        if self.network_mode is not None:
            out.append(("network_mode", self.network_mode, self.network_mode_count, None))
        if self.type_mode is not None:
            out.append(("type_mode", self.type_mode, self.type_mode_count, None))
        out.append(("bidfloor_mean", None, self.bidfloor_count, self.bidfloor_mean))
        return out

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows(), STATISTICS_SCHEMA)

    def to_json(self) -> str:
        return json.dumps(self.__dict__, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "CleaningStatistics":
        return cls(**json.loads(text))


def fit_cleaning_statistics(df: DataFrame, min_count: int = DEFAULT_MIN_COUNT,
                            features: tuple[str, ...] = STATISTIC_FEATURES) -> CleaningStatistics:
    """Fit the statistics of ``features`` in one job and return them to the driver (bounded size)."""
    rows = statistics_table(df, min_count, features).collect()
    return CleaningStatistics.from_rows(rows, min_count)


def save_statistics(stats: CleaningStatistics, spark: SparkSession, path: str, overwrite: bool = False) -> None:
    """Store the statistics as a one-row JSON text file below ``path``.

    ``overwrite`` replaces an existing folder (for folders made in this run); otherwise an
    existing ``path`` is an error.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    spark.createDataFrame([(stats.to_json(),)], "value string").coalesce(1).write.mode(mode).text(path)


def load_statistics(spark: SparkSession, path: str) -> CleaningStatistics:
    """Read statistics stored by ``save_statistics``."""
    return CleaningStatistics.from_json(spark.read.text(path).first()["value"])


# ---------------------------------------------------------------- per-column cleaners


def clean_os_column(os_col, kept: list[str]) -> Column:
    """Normalised os when it is a kept value, else 'other'."""
    norm = normalise_os(os_col)
    return F.when(norm.isin(kept), norm).otherwise(F.lit("other")) if kept else F.lit("other")


def fill_missing(c, mode: str | None, markers: tuple[str, ...] = ()) -> Column:
    """Replace null (and any exact ``markers``) with ``mode``; nothing changes without a mode."""
    c = F.col(c) if isinstance(c, str) else c
    if mode is None:
        return c
    missing = c.isNull()
    for m in markers:
        missing = missing | (c == F.lit(m))
    return F.when(missing, F.lit(mode)).otherwise(c)


def clean_network_column(network_col, mode: str | None) -> Column:
    """Fill null or empty codes with the mode, then map codes to carrier names."""
    return carrier_name(fill_missing(network_col, mode, ("",)))


def clean_type_column(type_col, mode: str | None) -> Column:
    """Fill null types and the exact 'CLICK' marker with the mode; other values stay."""
    return fill_missing(type_col, mode, ("CLICK",))


def impute_mean_column(bidfloor_col, mean: float) -> Column:
    """Fill null floors with the mean; NaN is not null and stays."""
    c = F.col(bidfloor_col) if isinstance(bidfloor_col, str) else bidfloor_col
    return F.coalesce(c.cast("double"), F.lit(float(mean)))


def apply_cleaning(df: DataFrame, stats: CleaningStatistics, tz: str = "UTC",
                   keep: tuple[str, ...] = ("impid",), with_flags: bool = True,
                   label: str | None = "label") -> DataFrame:
    """Clean raw impressions with fitted statistics: one filter and projections, no shuffle.

    Rows with a null ``os`` are dropped. Output: ``keep`` columns, then os, network,
    appOrSite, timestamp (hour text), bidfloor, size (text), interests (token array),
    label (0/1 int; 0 when ``label`` is None), type, and with ``with_flags`` the 157
    interest flags in vocabulary order.
    """
    kept = sorted(stats.os_kept)
    label_col = label_to_int(label) if label is not None else F.lit(0)
    base = df.where(F.col("os").isNotNull()).select(
        *keep,
        clean_os_column("os", kept).alias("os"),
        clean_network_column("network", stats.network_mode).alias("network"),
        F.col("appOrSite").cast("string").alias("appOrSite"),
        hour_of_day(F.col("timestamp").cast("bigint"), tz).alias("timestamp"),
        impute_mean_column("bidfloor", stats.floor_fill).alias("bidfloor"),
        size_text("size").alias("size"),
        interest_tokens("interests").alias("interests"),
        label_col.alias("label"),
        clean_type_column(F.col("type").cast("string"), stats.type_mode).alias("type"),
    )
    if not with_flags:
        return base
    # Tokens are computed once in the projection above; flags only test membership.
    return multi_hot(base, "interests")


def clean_impressions(df: DataFrame, min_count: int = DEFAULT_MIN_COUNT, tz: str = "UTC",
                      keep: tuple[str, ...] = ("impid",), with_flags: bool = True) -> DataFrame:
    """Fit the statistics on ``df`` itself, then clean it (batch statistics)."""
    return apply_cleaning(df, fit_cleaning_statistics(df, min_count), tz, keep, with_flags)


def multi_hot(df: DataFrame, tokens: str = "interests", vocabulary: list[str] | None = None) -> DataFrame:
    """Add one 0/1 column per vocabulary code, in vocabulary order. Other columns stay."""
    vocabulary = INTEREST_VOCABULARY if vocabulary is None else vocabulary
    return df.select("*", *interest_flags(tokens, vocabulary))
