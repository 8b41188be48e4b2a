import os
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.text_quality import (
    MEASURES, crossed_cut, fit, learn_quality, log_odds, measure, measures_of, quality_of, score_quality, shallow_tree,
)
from tests.llm.rows import ODD, documents


@pytest.mark.parametrize("scale,least", [("sf0.01", 0.9), ("sf0.1", 0.97)])
def test_held_out_documents(spark, scale, least):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = score_quality(spark, tables).collect()
    assert len(rows) == spark.read.parquet(f"{tables}/documents.parquet").count()
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    good, bad = ([r for r in rows if r.held_out and labels.get(r.doc_id) == q] for q in (1, 0))
    assert len(good) > 50 and len(bad) > 5
    ahead = np.mean([(g.score > b.score) + (g.score == b.score) / 2 for g in good for b in bad])
    assert ahead > least


def test_an_interaction_of_two_measures_is_learned():
    rng = np.random.default_rng(1)
    values = rng.random((4000, len(MEASURES)))
    good = ((values[:, 2] > 0.5) ^ (values[:, 7] > 0.5)).astype(float)  # neither measure tells anything alone
    model = fit(values[:3000], good[:3000])
    assert (2, 7) in model.pairs
    assert np.mean((log_odds(values[3000:], model) > 0) == good[3000:]) > 0.95


def test_cuts_equal_a_plain_search():
    rng = np.random.default_rng(2)
    slope, bend = rng.normal(size=9), rng.random(9)
    cuts = [np.concatenate([np.full(len(s), -s.sum() / (b.sum() + 1)) for s, b in ((slope[:c], bend[:c]), (slope[c:], bend[c:]))]) for c in range(1, 9)]
    loss = [slope @ c + (bend @ c**2 + c[0]**2 + c[-1]**2) / 2 for c in cuts]
    assert np.allclose(shallow_tree(slope, bend, 1), cuts[int(np.argmin(loss))])
    slope, bend = rng.normal(size=(4, 4)), rng.random((4, 4))
    gains = [sum(slope[a, b].sum()**2 / (bend[a, b].sum() + 1) for a in (slice(i), slice(i, None)) for b in (slice(j), slice(j, None)))
             for i in range(1, 4) for j in range(1, 4)]
    assert np.isclose(crossed_cut(slope, bend)[0], max(gains))


def test_odd_rows(spark):
    docs = documents(spark).withColumn("measures of", F.lit(1))
    measured = docs.withColumn("measures", measures_of(docs.text))
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (2, 1), (None, 0), (3, None), (4, 5), (99, 1)], "doc_id long, quality int")
    scores = measured.withColumn("score", quality_of(F.col("measures"), learn_quality(measured, labels))).collect()
    assert len(scores) == len(ODD) and all(0 < r.score < 1 for r in scores)
    assert len({r.score for r in scores if not r.text}) == 1
    assert measure(None) == measure("") == [0.0] * len(MEASURES) and np.isfinite(measure(" \n")).all()


def test_no_labels(spark):
    measured = documents(spark).select("doc_id", measures_of(F.col("text")).alias("measures"))
    model = learn_quality(measured, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r[0] for r in measured.select(quality_of(F.col("measures"), model)).collect()} == {0.5}
