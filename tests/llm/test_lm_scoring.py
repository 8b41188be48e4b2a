import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import lm_scoring as lm
from ledgerlake.llm.subwords import MODEL_FILE, read_vocabulary
from tests.llm.rows import ODD, documents


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def test_gradient_equals_differences():
    rng = np.random.default_rng(3)
    sizes = np.array([40, 5, 70])
    keys, target, _ = lm.blocks(rng.integers(0, 256, sizes.sum()), sizes)
    model = lm.Attention()
    model.weights = {k: v.astype(np.float64) + 0.01 for k, v in model.weights.items()}
    real = (target != lm.BLANK).sum()
    loss = lambda: -model.log10(keys, target).sum() * np.log(10) / real
    found = model.gradient(keys, target)
    for name, w in model.weights.items():
        at = np.unravel_index(np.abs(found[name]).argmax(), w.shape)
        w[at] += 1e-4
        up = loss()
        w[at] -= 2e-4
        assert found[name][at] == pytest.approx((up - loss()) / 2e-4, rel=1e-2)
        w[at] += 1e-4


def test_probabilities_of_all_classes_add_up_to_one():
    keys, _, _ = lm.blocks(np.arange(20) * 7, np.array([20]))
    target = np.full((lm.CLASSES, lm.BLOCK), lm.BLANK)
    target[:, 9] = np.arange(lm.CLASSES)
    model = lm.Attention()
    found = model.log10(np.repeat(keys, lm.CLASSES, axis=0), target)
    assert np.ptp(found) > 0.1 and (10 ** found).sum() == pytest.approx(1, abs=1e-4)
    group, place, _ = model.predict(np.ones((lm.CLASSES, lm.WIDTH), np.float32), np.arange(lm.CLASSES))
    assert group.shape[1] + place.shape[1] == 32  # of 256


def test_a_token_never_sees_later_ones():
    model = lm.Attention()
    keys, _, _ = lm.blocks(np.arange(100), np.array([100]))
    changed = keys.copy()
    changed[1, lm.BLOCK + 20:] = 7
    same = np.isclose(model.forward(keys)[0][1], model.forward(changed)[0][1]).all(axis=1)
    assert same[:20].all() and not same[20:].all()


def test_word_counts_equal_a_plain_count_and_the_model_beats_them(spark, vocabulary):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    rows = lm.score_texts(docs, F.col("doc_id") % 5 == 1, vocabulary).collect()
    words = {r.doc_id: [*(r.text or "").encode().translate(lm.TO_LOWER).split(), b""] for r in docs.collect()}
    counts = Counter(w for i, ws in words.items() if i % 5 != 1 for w in ws)
    n = sum(counts.values())
    every = math.log10(n + 0.5 * (len(counts) + 1))
    assert len(rows) == len(words)
    for r in rows:
        ws = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in counts for w in ws), n)
        assert r.base_score == pytest.approx(sum(math.log10(counts[w] + 0.5) - every for w in ws), abs=1e-6)
    held_out = [r for r in rows if r.held_out]
    gain = sum(r.score - r.base_score for r in held_out) / sum(r.n_tokens for r in held_out)
    assert gain > 0.05, gain


def test_the_model_learns_from_texts_that_it_did_not_start_on(spark, vocabulary):
    docs = documents(spark, [(i, "red green blue " * 3000, "en", "a", 1, None) for i in range(60)])
    rows = lm.score_texts(docs, F.lit(False), vocabulary, train_docs=0).collect()
    untrained = math.log10(1 / lm.CLASSES)
    assert all(r.score / r.n_tokens > untrained / 2 for r in rows), rows[0]


def test_odd_rows(spark, vocabulary):
    rows = lm.score_texts(documents(spark), F.col("doc_id") == 2, vocabulary).collect()
    assert len(rows) == len(ODD)
    assert {r.n_tokens for r in rows if r.doc_id in (3, 4, 5)} == {1}
    assert all(r.score < 0 and r.base_score < 0 for r in rows)


def test_empty_table(spark, vocabulary):
    assert lm.score_texts(documents(spark, []), F.lit(False), vocabulary).count() == 0
