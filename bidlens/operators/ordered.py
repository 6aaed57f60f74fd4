"""Running totals over a global order without funnelling rows into one task.

A window ordered over a whole group puts the group in one task. Here the rows are
range-partitioned on the order instead, each range is summed on its own, and the
ranges' totals (one row per range, a bounded table) give each range its offset.
The range-partitioned rows are checkpointed, so a lost executor cannot re-sample
different range bounds between the in-range sums and the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   values: Sequence[str], prefix: str = "cum_",
                   num_ranges: int | None = None, totals: str | None = None) -> DataFrame:
    """Add ``<prefix><v>``: the sum of ``v`` over all rows of the same ``keys`` up to and
    including this row in ``order``.

    Rows should be distinct in (keys, order), as after a ``groupBy`` on them; rows that
    tie on the order are summed in an arbitrary but fixed order. With ``totals`` set,
    ``<totals><v>`` holds the sum of ``v`` over all rows of the same keys, taken from
    the per-range table rather than from another pass over the rows.
    """
    spark = df.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_cols = [F.col(k) for k in keys]
    ranged = df.repartitionByRange(n, *key_cols, *order).withColumn("_range", F.spark_partition_id())
    # Range bounds come from sampling; both uses below must see the same bounds, so the
    # ranged rows are written once to the shared checkpoint folder (this also cuts lineage).
    ranged = ranged.checkpoint(eager=True)

    range_totals = ranged.groupBy(*keys, "_range").agg(*[F.sum(v).alias(v) for v in values])
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = range_totals.select(
        *keys, "_range", *values,
        *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_off_{v}") for v in values])

    if totals:
        whole = Window.partitionBy(*keys)
        offsets = offsets.select("*", *[F.sum(F.col(v)).over(whole).alias(f"{totals}{v}") for v in values])
        offsets = offsets.drop(*values)
    else:
        offsets = offsets.drop(*[v for v in values if v in offsets.columns])

    upto = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = ranged.select("*", *[F.sum(v).over(upto).alias(f"_in_{v}") for v in values])
    joined = within.join(offsets, [*keys, "_range"], "inner")
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_in_{v}") + F.col(f"_off_{v}")).alias(f"{prefix}{v}") for v in values],
        *([F.col(f"{totals}{v}") for v in values] if totals else []))
