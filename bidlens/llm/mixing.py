"""Mixing of sources to target weights by Pfair scheduling.

Each source's documents are cut into blocks. With share w of the mix, its block k is released at slot floor(k / w)
and due by slot ceil((k + 1) / w); of the released blocks the one due first takes the next slot. At every
point of the mix each source is then less than one block away from its target. Shares are exact fractions, so this
holds for any number of sources and any weights, and to the end of the mix.

The schedule of blocks is worked out once, on the driver. Blocks have ``BLOCK_ROWS`` rows, and more where the mix
would otherwise have over ``PLACES`` places.
"""

from __future__ import annotations

from fractions import Fraction
from heapq import heappop, heappush

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLACES = 1 << 20
BLOCK_ROWS = 64
SMOOTHING = 0.8


def schedule(weights: dict[str, float], blocks: dict[str, int]) -> dict[str, list[int]]:
    """The slots of each source's blocks, earliest deadline first, until every source has used all its blocks.

    Sources that are used up before go on with further blocks.
    """
    parts = {s: Fraction(w) for s, w in weights.items()}
    total = sum(parts.values())
    shares = {s: ((w / total).numerator, (w / total).denominator) for s, w in parts.items()}
    slots: dict[str, list[int]] = {s: [] for s in weights}
    later = [(0, s) for s in sorted(weights)]  # next block of each source by release
    ready: list[tuple[int, str]] = []  # and by deadline, once it is released
    left, slot = len(weights), 0
    while left:
        while later and later[0][0] <= slot:
            _, s = heappop(later)
            n, d = shares[s]
            heappush(ready, (-(-(len(slots[s]) + 1) * d // n), s))
        _, s = heappop(ready)
        slots[s].append(slot)
        left -= len(slots[s]) == blocks[s]
        n, d = shares[s]
        heappush(later, (len(slots[s]) * d // n, s))
        slot += 1
    return slots


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id", source_col: str = "source",
          block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All rows with mix_slot, their block's place in the mix, and mix_epoch, how often they came before.

    The mix ends when every source was used whole; sources that are used up before start over with the
    next epoch, so that the weights hold to the end. ``weights`` needs a value for every source (a null
    source is ""); by default a source weighs its number of rows to the power SMOOTHING. A source's rows are
    spread evenly over its blocks in the order of a hash of their ids; repeated rows and rows without an id
    each have a place. Columns named mix_slot or mix_epoch are replaced.
    """
    spark = docs.sparkSession
    rows = docs.drop("mix_slot", "mix_epoch").select(F.struct("*").alias("row"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("s"),
                                                     F.xxhash64(id_col).alias("h"))
    buckets = rows.groupBy("s", F.pmod("h", F.lit(1 << 12)).alias("fine")).count().checkpoint()
    sizes = {r["s"]: r["n"] for r in buckets.groupBy("s").agg(F.sum("count").alias("n")).collect()}  # a row for each source
    if not sizes:
        return docs.drop("mix_slot", "mix_epoch").select("*", F.lit(0).cast("long").alias("mix_slot"), F.lit(0).cast("long").alias("mix_epoch"))
    weights = {s: n ** SMOOTHING if weights is None else weights[s] for s, n in sizes.items()}
    total = sum(weights.values())
    while block_rows < max(sizes.values()) and max(-(-n // block_rows) * total / weights[s] for s, n in sizes.items()) > PLACES:
        block_rows *= 2
    blocks = {s: -(-n // block_rows) for s, n in sizes.items()}
    places = schedule(weights, blocks)
    table = spark.createDataFrame([(s, sizes[s], blocks[s], places[s]) for s in sizes], "s string, n long, blocks long, places array<long>")
    before = Window.partitionBy("s").orderBy("fine").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.select("s", "fine", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("s", "fine").orderBy("h")) - 1
    ranked = rows.withColumn("fine", F.pmod("h", F.lit(1 << 12))).withColumn("rank", within).join(starts, ["s", "fine"])
    block = F.expr("(start + rank) * blocks div n")
    used = (ranked.join(F.broadcast(table), "s").withColumn("block", block)
            .withColumn("mix_epoch", F.explode(F.expr("sequence(0L, (size(places) - 1 - block) div blocks)")))
            .withColumn("mix_slot", F.expr("places[cast(block + mix_epoch * blocks as int)]")))
    return used.select("row.*", "mix_slot", "mix_epoch")
