import os

import numpy as np
from pyspark.sql import functions as F

from orgledger.llm.quality import fit_quality, fit_trees, quality_score
from orgledger.llm.queries import document_quality

from .conftest import table


def test_held_out_accuracy(spark, sf_small):
    labels = spark.read.parquet(os.path.join(sf_small, "labels.parquet"))
    scored = document_quality(spark, sf_small)
    assert scored.count() == spark.read.parquet(os.path.join(sf_small, "documents.parquet")).count()
    right = scored.where("held_out").join(labels, "doc_id").groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right"))
    assert {r.quality: r.right >= 0.9 for r in right.collect()} == {0: True, 1: True}


def test_trees_learn_an_interaction_and_traverse_as_trained():
    x = np.random.default_rng(0).random((4000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    model = fit_trees(x[:3000], y[:3000])
    assert np.mean((model.predict(x[3000:]) > 0.5) == y[3000:]) > 0.97

    def walk(row):
        total = model.base
        for features, thresholds, values in zip(model.features, model.thresholds, model.values):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            total += values[node - len(features)]
        return 1 / (1 + np.exp(-total))

    assert np.allclose(model.predict(x[:50]), [walk(r) for r in x[:50]])


def test_without_usable_labels_and_with_odd_texts(spark):
    docs = table(spark, "doc_id long, text string", [(1, None), (1, None), (2, ""), (3, "a word " * 100_000), (None, "\x00 é")], quality="old", x="old")
    labels = spark.createDataFrame([(1, None), (9, 1), (None, 0)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    assert [r[0] for r in docs.select(quality_score(docs.text, model)).collect()] == [0.5] * 5
    assert docs.limit(0).select(quality_score(docs.text, fit_quality(docs.limit(0), labels))).collect() == []
