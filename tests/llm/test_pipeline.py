"""The corpus pipeline on made-up documents."""

import random

import corpus_pipeline
import pytest


def _tables(spark, folder):
    rng = random.Random(5)
    text = lambda n=60: " ".join(rng.choice(["river", "stone", "light", "winter", "garden", "music", "paper", "window"]) + str(rng.randrange(90)) for _ in range(n))
    same, near, question = text(), text(), "Anna buys 12 red apples and gives 5 of them to her old friend Tom before the long walk home . How many are left ?"
    rows = [(1, same), (1, same), (2, same), (None, same), (10, near), (11, near + " end"), (None, near + " the end"),
            (20, text() + " " + question + " " + text()), *[(100 + i, text()) for i in range(30)], (300, None)]
    rows = [(i, t, "en", f"s{n % 3}", len(t or "")) for n, (i, t) in enumerate(rows)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return same, near, rows


def test_one_document_of_each_group_reaches_the_mix(spark, scratch):
    same, near, rows = _tables(spark, scratch)
    mix = corpus_pipeline.run(spark, scratch).where("mix_epoch = 0").collect()
    texts = [r.text for r in mix]
    assert texts.count(same) == 1 and sum((t or "").startswith(near) for t in texts) == 1
    assert sorted(r.doc_id for r in mix if r.doc_id and 100 <= r.doc_id) == [*range(100, 130), 300]
    assert 20 not in {r.doc_id for r in mix}


@pytest.mark.parametrize("stage", range(5))
def test_stages_take_an_empty_table(spark, scratch, stage):
    _tables(spark, scratch)
    docs = spark.read.parquet(f"{scratch}/documents.parquet").limit(0)
    assert corpus_pipeline.STAGES[stage][1](spark, docs, scratch).collect() == []
