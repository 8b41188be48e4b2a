import hashlib
import math
import os
import re
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.resampling import Key, draw, kth_key, rate, resample, resample_documents
from ledgerlake.sources.tables import materialize
from tests.llm.rows import ODD, documents


def runs(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return words, [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_draw(docs, target, percent, min_words):
    def counts(texts):
        total = [0] * 10_000
        for t in texts:
            for r in runs(t)[1]:
                total[crc32(r.encode()) % 10_000] += 1
        return total

    s, t = counts(d["text"] for d in docs), counts(target)
    s_all, t_all = sum(s) + 10_000, sum(t) + 10_000
    rows = []
    for d in docs:
        words, found = runs(d["text"])
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in (crc32(r.encode()) % 10_000 for r in found))
        name = "" if d["doc_id"] is None else d["doc_id"]
        h = int(hashlib.sha256(f"42:{name}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([d["doc_id"], len(found), weight, score, None, len(words)])
    fit = sorted((r for r in rows if r[5] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0] or 0, r[1], r[2]))
    for i, r in enumerate(fit[:len(fit) * percent // 100]):
        r[4] = i + 1
    return sorted((tuple(r[:5]) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_document_equals_a_plain_draw(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    target = [r.text for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()]
    got = sorted((tuple(r) for r in resample_documents(spark, tables).collect()), key=repr)
    assert got == plain_draw(docs, target, 5, 20)


def test_odd_rows_ties_and_clashing_names(spark):
    docs = documents(spark).withColumns({"score": F.lit("own"), "rank": F.lit(7), "a.b": F.lit(1)})
    target = spark.createDataFrame([("Ein Haus am See",), (None,), ("",)], "text string")
    got = resample(docs, target, percent=50, min_words=1)
    assert got.columns.count("score") == got.columns.count("rank") == 1 and "a.b" in got.columns
    rows = sorted((tuple(r) for r in got.select("doc_id", "n_features", "weight", "score", "rank").collect()), key=repr)
    assert rows == plain_draw([{"doc_id": r[0], "text": r[1]} for r in ODD], ["Ein Haus am See"], 50, 1)


@pytest.mark.parametrize("k", [1, 2, 499, 500, 501, 3000])
def test_any_place_in_the_order_is_found(spark, k):
    keys = [((i * 7919) % 41, i // 3) for i in range(3000)]  # many ties, and equal keys
    table = materialize(spark.createDataFrame(keys, "cost long, doc_id long").repartition(7))
    assert kth_key(table, k) == Key(*sorted(keys)[k - 1])


def test_empty_tables(spark):
    docs, target = documents(spark, []), spark.createDataFrame([], "text string")
    assert resample(docs, target).count() == 0
    assert draw(rate(documents(spark), target)).where("rank is not null").count() == 0
