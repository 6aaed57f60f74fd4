"""Toxicity scores from two Kneser-Ney models, one of toxic and one of ordinary texts.

Both models are counted over all labelled texts. A pair of words backs off to its words: what these lead to expect
of the pair's occurrences in either class stands for ``PRIOR`` occurrences, so a frequent pair speaks for itself and
a rare one says what its words say. A single word backs off to continuation counts, after how many
different words it was seen, and these to continuation counts shared by both classes. Counts are discounted
first, so that rare expressions speak for neither class.

The ratio of the two likelihoods falls into a weight for each word and an addition for pairs. This table grows
with the corpus. Tasks hold it while it is counted to have no more than ``HELD`` entries; of a larger one they
hold the entries used most, and every text is joined with those of the others that it needs. Scores are the same
either way.

A text is as toxic as its most toxic passage: the highest weight of a word in its context, the highest average of
``PASSAGE`` words and the average over the whole text go through a logistic model, fitted on labelled texts that the
counts leave out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.llm.storage import stored
from bidlens.llm.words import Words, byte_slices, mix, words_of

PASSAGE = 3
PRIOR = 300.0  #: occurrences of a pair for which the expectation from its words stands
DISCOUNT = 4.0  #: taken off all counts: what a class has seen no more often is left to the shared counts
HELD = 1 << 22  #: entries of the table of weights that each task holds (12 bytes each)
LEAST = 0.01  #: weights nearer to zero are left out
_STEP = np.uint64(0xD1342543DE82EF95)
_FEATURES = ["word", "passage", "mean"]


def _before(words: Words) -> np.ndarray:
    """Hash of the word before each word; 0 at the beginning of a text."""
    before = np.r_[np.uint64(0), words.hash[:-1]] if len(words.hash) else words.hash
    before[words.first[:-1][np.diff(words.first) > 0]] = 0
    return before


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * _STEP + word)


def _counted(texts: DataFrame, pairs: bool) -> DataFrame:
    """How often each word occurs in toxic and in ordinary texts; with ``pairs``, after each word before it."""

    def count(batches):
        for whole in batches:
            for at, n in byte_slices(whole["text"]):
                batch = whole.slice(at, n)
                words = words_of(batch["text"], lower=True)
                toxic = np.repeat(batch["toxic"].to_numpy(zero_copy_only=False) == 1, np.diff(words.first))
                before = _before(words) if pairs else np.zeros(len(words.hash), np.uint64)
                _, first, which = np.unique(_pair(before, words.hash), return_index=True, return_inverse=True)
                order = np.argsort(words.hash[first])  # rows of one word follow each other, which packs well
                first, both = first[order], [np.bincount(which[x], minlength=len(first)).astype(np.int32)[order] for x in (toxic, ~toxic)]
                yield pa.RecordBatch.from_arrays([pa.array(x[first].view(np.int64)) for x in (words.hash, before)] + [pa.array(x) for x in both],
                                                 ["word", "before", "toxic", "ordinary"])

    return (texts.mapInArrow(count, "word long, before long, toxic int, ordinary int")
            .groupBy("word", "before").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def fit_language_models(texts: DataFrame) -> DataFrame:
    """Count both models over all rows of texts (columns text and toxic, 1 or 0).

    The result has the key of each word or pair, its weight (toxic less ordinary log-probability, relative to a
    word never seen; a pair's comes on top of its word's) and how often it was seen.
    """
    counts = stored(_counted(texts, False).drop("before"), "words")
    # in one aggregation: each word's number of different words before it, and the pairs that a class has seen often
    often = F.greatest("toxic", "ordinary") > DISCOUNT
    kind = F.struct(F.lit(None).cast("long").alias("before"), *[(F.col(c) > 0).cast("long").alias(c) for c in ("toxic", "ordinary")], F.lit(1).alias("n"))
    pair = F.when(often & (F.col("before") != 0), F.struct("before", "toxic", "ordinary", F.lit(0).alias("n")))
    table = stored(_counted(texts, True).select("word", F.inline(F.array_compact(F.array(kind, pair))))
                   .groupBy("word", "before").agg(*[F.sum(c).alias(c) for c in ("toxic", "ordinary", "n")]), "continuations")

    kinds = table.where("before is null")
    left = {c: F.sum(F.greatest(F.col(c) - DISCOUNT, F.lit(0))) for c in ("toxic", "ordinary")}
    sums = kinds.agg(F.sum("toxic"), F.sum("ordinary"), left["toxic"], left["ordinary"], F.sum(F.col("n") + 1)).first()
    mass = np.maximum(np.array([sums[0] or 0, sums[1] or 0], float), 1)
    spare = 1 - np.array([sums[2] or 0, sums[3] or 0]) / mass
    everything = float(sums[4] or 1)
    shared = (F.col("n") + 1) / everything

    def chance(i: int, column: str) -> Column:
        return F.greatest(F.col(column) - DISCOUNT, F.lit(0)) / float(mass[i]) + float(spare[i]) * shared

    unseen = float(np.log(spare[0]) - np.log(spare[1]))
    words = kinds.select("word", (F.log(chance(0, "toxic")) - F.log(chance(1, "ordinary")) - unseen).alias("weight"))
    uses = counts.select("word", F.expr("toxic + ordinary").alias("uses"))
    single = words.join(uses, "word").select(F.lit(0).cast("long").alias("before"), "word", "weight", "uses")

    times = counts.select(F.col("word").alias("before"), F.col("toxic").alias("t"), F.col("ordinary").alias("o"))
    toxic, ordinary = (F.greatest(F.col(c) - DISCOUNT, F.lit(0)) for c in ("toxic", "ordinary"))
    # the share of the pair's occurrences that should be toxic by its words alone
    total = counts.agg(F.sum("toxic"), F.sum("ordinary")).first()
    usual = (total[0] or 0) / max(1, (total[0] or 0) + (total[1] or 0))
    odds = (F.col("t") + usual) / (F.col("o") + (1 - usual)) * F.exp("weight")
    share = F.greatest(F.least(odds / (1 + odds), F.lit(1 - 1e-6)), F.lit(1e-6))
    addition = F.log(toxic / share + PRIOR) - F.log(ordinary / (1 - share) + PRIOR)
    double = (table.where("before is not null").drop("n").join(words, "word").join(times, "before")
              .select("before", "word", addition.alias("weight"), F.expr("toxic + ordinary").alias("uses")))

    def keyed(batches):
        for b in batches:
            before, word = (b[c].to_numpy().view(np.uint64) for c in ("before", "word"))
            yield pa.RecordBatch.from_arrays([pa.array(np.where(before == 0, word, _pair(before, word)).view(np.int64)), b["weight"], b["uses"]],
                                             ["key", "weight", "uses"])

    weights = single.union(double).where(F.abs("weight") >= LEAST)
    return stored(weights.mapInArrow(keyed, "key long, weight double, uses long"), "weights")


class Weights:
    """Weights by key, as sorted arrays; other keys weigh nothing."""

    def __init__(self, key: np.ndarray, weight: np.ndarray):
        order = np.argsort(key)
        self.key, self.weight = (key[order], weight[order].astype(np.float32)) if len(key) else (np.zeros(1, np.uint64), np.zeros(1, np.float32))

    def at(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The weight of each key, and whether it is there."""
        place = np.minimum(np.searchsorted(self.key, keys), len(self.key) - 1)
        there = self.key[place] == keys
        return np.where(there, self.weight[place], 0).astype(float), there


def text_features(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """Replace column text by word, the highest weight of a word in its context, passage, the highest average of
    ``PASSAGE`` words, and mean, the average over the text."""
    n, most = weights.count(), HELD
    least = weights.approxQuantile("uses", [1 - most / 2 / n], most / 4 / n)[0] if n > most else -1
    table = weights.where(F.col("uses") > least).select("key", "weight").toArrow()
    held = Weights(table["key"].to_numpy().view(np.uint64), table["weight"].to_numpy())
    kept = [c for c in texts.columns if c != "text"]
    if n > most:  # each text gets the further entries that it needs
        texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "texts")

        def ask(batches):
            for whole in batches:
                for at, size in byte_slices(whole["text"]):
                    words = words_of(whole["text"].slice(at, size), lower=True)
                    keys = np.concatenate([words.hash, _pair(_before(words), words.hash)])
                    rows = np.tile(whole["row"].slice(at, size).to_numpy()[words.documents()], 2)
                    new = np.flatnonzero(~held.at(keys)[1])
                    _, first = np.unique(_pair(keys[new], rows[new].astype(np.uint64)), return_index=True)
                    yield pa.RecordBatch.from_arrays([pa.array(rows[new][first]), pa.array(keys[new][first].view(np.int64))], ["row", "key"])

        further = (texts.select("text", "row").mapInArrow(ask, "row long, key long").join(weights, "key")
                   .groupBy("row").agg(F.collect_list("key").alias("keys"), F.collect_list("weight").alias("weights")))
        texts = texts.join(further, "row", "left").drop("row")

    def measure(batches):
        for whole in batches:
            for at, size in byte_slices(whole["text"]):
                batch = whole.slice(at, size)
                words = words_of(batch["text"], lower=True)
                keys, pairs = words.hash, _pair(_before(words), words.hash)
                ratios = held.at(keys)[0] + held.at(pairs)[0]
                if "keys" in batch.schema.names:
                    own = Weights(batch["keys"].flatten().to_numpy().view(np.uint64), batch["weights"].flatten().to_numpy())
                    ratios += own.at(keys)[0] + own.at(pairs)[0]
                total = np.r_[0.0, np.cumsum(ratios)]
                first, last = words.first[:-1], words.first[1:]
                length = np.maximum(last - first, PASSAGE)
                mean = (total[last] - total[first]) / length
                passage, word = mean.copy(), np.zeros(size)
                long, some = np.flatnonzero(last - first >= PASSAGE), np.flatnonzero(last > first)
                if len(long):
                    runs = np.r_[(total[PASSAGE:] - total[:-PASSAGE]) / PASSAGE, 0.0]
                    cuts = np.stack([first[long], last[long] - PASSAGE + 1], axis=1).ravel()
                    passage[long] = np.maximum.reduceat(runs, cuts)[::2]
                if len(some):
                    word[some] = np.maximum.reduceat(ratios, first[some])
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(word), pa.array(passage), pa.array(mean)], [*kept, *_FEATURES])

    fields = "".join(f"`{c}` {texts.schema[c].dataType.simpleString()}, " for c in kept)
    return texts.mapInArrow(measure, fields + ", ".join(f"{c} double" for c in _FEATURES))


def toxicity_scores(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic") -> DataFrame:
    """One row per document: its id and score, 0 to 1, higher where the label 1 is likelier.

    ``labelled`` has a text and a label, 1 or 0; rows with another label are not used. A quarter of its
    texts, the same for equal texts, calibrates the scores. Null and empty texts get the score of a text
    that speaks for neither class; if a label is missing altogether, every score is its overall share.
    Repeated rows are each counted and scored. An empty table gives no rows. Labels, ids and other columns have no
    part in a score.
    """
    known = stored(labelled.where(F.col(label_col).isin(0, 1))
                   .select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(label_col).cast("int").alias("toxic")), "labelled")
    apart = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    weights = fit_language_models(known.where(~apart))
    sample = stored(text_features(known.where(apart), weights), "calibration")
    measured = text_features(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")), weights)
    rows, share = sample.agg(F.count("*"), F.avg("toxic")).first()
    if not rows or share in (0, 1):
        return measured.select(F.col("id").alias(id_col), F.lit(float(share or 0)).alias("score"))
    fitted = LogisticRegression(labelCol="toxic", regParam=1e-4).fit(
        sample.select("toxic", array_to_vector(F.array(*_FEATURES)).alias("features")))
    return measured.select(F.col("id").alias(id_col), _logistic(fitted.coefficients, fitted.intercept, *_FEATURES).alias("score"))


def _logistic(weights, intercept: float, *columns: str) -> Column:
    total = F.lit(float(intercept))
    for w, c in zip(weights, columns):
        total = total + F.lit(float(w)) * F.col(c)
    return 1 / (1 + F.exp(-total))
