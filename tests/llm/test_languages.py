import os
from collections import Counter

from ledgerlake.llm.languages import gram_counts, identify_languages, language_of, learn_profiles
from tests.llm.rows import ODD, documents


def test_counts_equal_a_plain_count():
    grams, counts = gram_counts("Ab, a-B  c")
    want = Counter()
    padded = " ab a b c "
    for n in (1, 2, 3):
        want.update(padded[i:i + n] for i in range(len(padded) - n + 1) if padded[i:i + n] != " ")
    assert sorted(counts) == sorted(want.values()) and len(grams) == len(want)
    assert len(gram_counts(" 12 !")[0]) == len(gram_counts(None)[0]) == 0


def test_held_out_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    rows = identify_languages(spark, tables).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    docs = documents(spark)
    profiles = learn_profiles(docs)
    assert profiles.languages == ["de", "en", "fr", "ru"] or profiles.languages == ["de", "en", "ru"]
    found = docs.withColumn("found", language_of(docs.text, profiles)).collect()
    assert len(found) == len(ODD)
    for r in found:
        empty = not any(c.isalpha() for c in r.text or "")
        assert (r.found.lang == "und") == empty and (r.found.score > 0 or empty)


def test_no_labels(spark):
    profiles = learn_profiles(documents(spark, []))
    docs = documents(spark)
    assert {r[0] for r in docs.select(language_of(docs.text, profiles)["lang"]).collect()} == {"und"}
