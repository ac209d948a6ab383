"""Toxicity decisions on texts whose labels the model has not seen."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from scorewise.llm import queries, toxicity
from scorewise.session import read_table


def test_decisions_on_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = queries.toxicity_scores(spark, folder)
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(F.col("toxic").isin(0, 1))
    toxic, predicted = F.col("toxic") == 1, F.col("predicted") == 1
    found = scores.where("held_out").join(labels, "doc_id").agg(
        F.count_if(toxic).alias("toxic"), F.count_if(toxic & predicted).alias("caught"),
        F.count_if(~toxic).alias("clean"), F.count_if(~toxic & predicted).alias("alarms")).first()
    print(found)
    assert found.toxic > 100 and found.caught >= 0.6 * found.toxic and found.alarms <= 0.01 * found.clean


def test_empty_and_unlabelled_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (4, 7)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(none, labels)
    assert toxicity.with_toxicity(none, model).count() == 0
    texts = spark.createDataFrame([(1, None), (2, ""), (None, "some words")], none.schema)
    assert {row.score for row in toxicity.with_toxicity(texts, model).collect()} == {0.5}
