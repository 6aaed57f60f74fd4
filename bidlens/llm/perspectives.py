"""Dialogues as training texts, once from the perspective of every participant.

For each participant the dialogue is written out with that speaker as the assistant and all others as named
users. ``spans`` marks the characters that the assistant says, which are those to learn from. System
messages set the scene for everyone and take no perspective.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.operators.ordered import running_totals

PART = 512  #: turn numbers in one training text


def _harmless(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<|"), F.lit("< |")), F.lit("|>"), F.lit("| >"))


def _in_parts(rows: DataFrame, part: int) -> DataFrame:
    """Rows with the part that each belongs to. Turns without a number are counted, so that no part gathers them all.

    The last ``part`` of them open part 0; the ones before fill parts -1, -2 and so on.
    """
    numbered = rows.where("turn is not null").withColumn("part", F.floor(F.greatest(F.col("turn"), F.lit(0)) / part))
    loose = rows.where("turn is null").select("*", F.xxhash64("conversation").alias("key"), F.lit(1).alias("one"), F.monotonically_increasing_id().alias("row"))
    counted = running_totals(loose, ["key"], [F.col("speaker"), F.col("text"), F.col("row")], ["one"], totals="all_")
    placed = counted.select("conversation", F.lit(-1).cast(rows.schema["turn"].dataType).alias("turn"), "speaker", "text",
                            (-F.floor((F.col("all_one") - F.col("cum_one")) / part)).alias("part"))
    return numbered.union(placed)


def perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text",
                 part: int = PART) -> DataFrame:
    """One row per conversation, part and participant: the text, its spans (start, end) and n_turns.

    A conversation of more than ``part`` turn numbers continues in further rows, so that none is gathered
    whole; each begins with the conversation's first system message, which n_turns counts only where it stands. Where a
    message or a speaker's name holds ``<|`` or ``|>``, a space is put between, so that none can open a turn. Turns with one number follow each other by speaker and text. A null speaker is called unknown, null
    texts are empty, turns without a number come first, in parts from 0 downwards if there are many, and turns without a conversation form one.
    Repeated turns stay. An empty table gives no rows. A conversation with system messages only has no perspective and no row. Start
    and end count code points, the end excluded. Other columns are not read.
    """
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        _harmless(F.coalesce(F.col(speaker), F.lit("unknown"))).alias("speaker"), _harmless(F.coalesce(F.col(text), F.lit(""))).alias("text"))
    rows = _in_parts(rows, part)
    opening = F.min(F.when(F.col("speaker") == "system", F.struct("part", "turn", "speaker", "text")))
    opened = rows.groupBy("conversation").agg(opening.alias("opening")).where("opening is not null").select(F.col("conversation").alias("opened"), "opening")
    people = rows.where("speaker != 'system'").groupBy("conversation", "speaker").agg(F.count("*").alias("spoken")).drop("spoken")
    parts = (rows.groupBy("conversation", "part")
             .agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns"))
             .join(opened, F.col("conversation").eqNullSafe(F.col("opened")), "left").withColumn("n_turns", F.size("turns"))
             .withColumn("turns", F.when((F.col("opening.part") < F.col("part")) | ((F.col("part") < 0) & (F.col("opening.part") != F.col("part"))),
                                         F.concat(F.array(F.struct("opening.turn", "opening.speaker", "opening.text")), "turns")).otherwise(F.col("turns"))))
    mine = lambda t: t["speaker"] == F.col("me")
    head = lambda t: (F.when(t["speaker"] == "system", F.lit("<|system|>\n")).when(mine(t), F.lit("<|assistant|>\n"))
                      .otherwise(F.concat(F.lit("<|user name="), t["speaker"], F.lit("|>\n"))))
    both = parts.join(people.select(F.col("conversation").alias("of"), F.col("speaker").alias("me")), F.col("conversation").eqNullSafe(F.col("of")))
    said = both.select("conversation", "part", "me", "n_turns", F.transform("turns", lambda t: F.struct(
        mine(t).alias("mine"), head(t).alias("head"), t["text"].alias("text"))).alias("said"))
    end = lambda at, t: at + F.length(t["head"]) + F.length(t["text"]) + 1
    spans = F.aggregate("said", F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans")),
                        lambda done, t: F.struct(end(done["at"], t).alias("at"), F.when(t["mine"], F.concat(done["spans"], F.array(F.struct(
                            (done["at"] + F.length(t["head"])).alias("start"), (end(done["at"], t) - 1).alias("end"))))).otherwise(done["spans"]).alias("spans")))
    return said.select(F.col("conversation").alias(conversation), "part", F.col("me").alias("assistant"),
                       F.array_join(F.transform("said", lambda t: F.concat(t["head"], t["text"], F.lit("\n"))), "").alias("text"),
                       spans["spans"].alias("spans"), "n_turns")
