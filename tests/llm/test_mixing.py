from collections import defaultdict

import pytest

from ledgerlake.llm.mixing import mix_sources, pivotal_rounding
from tests.llm.rows import ODD, documents


def targets(sizes, weights=(5, 2, 1), most=3):
    """Share one step at a time: fill what is above its limit, share the rest anew."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    full, total = {}, sum(sizes.values())
    while True:
        free = [s for s in order if s not in full]
        rest = total - sum(full.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return share | full
        full |= {s: most * sizes[s] for s in over}


def test_targets_and_odd_rows(spark):
    sizes = defaultdict(int)
    for r in ODD:
        sizes[r[3]] += len((r[1] or "").split())
    want = targets(sizes)
    rows = mix_sources(documents(spark)).collect()
    assert len(rows) == len(ODD)
    by_size = {(v, round(want[s], 3)) for s, v in sizes.items()}
    assert {(r.source_size, round(r.target, 3)) for r in rows} == by_size
    assert all(0 <= r.taken <= 3 * r.size for r in rows)


def test_taken_words_keep_to_the_targets_and_reruns_agree(spark):
    # one source holds most rows
    rows = [(i, "w " * (1 + i * i % 97), None, f"s{max(0, i % 20 - 12)}", 0, "") for i in range(6000)]
    docs = documents(spark, rows)
    got = mix_sources(docs).collect()
    taken, target = defaultdict(int), {}
    source = {r[0]: r[3] for r in rows}
    for r in got:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] + 97 for s in target)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix_sources(docs).collect()))


def test_a_source_with_a_few_long_texts_keeps_to_its_target(spark):
    # one text holds up to more than half of its source
    sizes = {"a": [5000, 900, 800] + [40] * 90, "b": [3000] + [25] * 130, "c": [9000] + [50] * 120}
    rows = [(1000 * i + k, "w " * n, None, s, 0, "") for i, (s, ns) in enumerate(sizes.items()) for k, n in enumerate(ns)]
    got = mix_sources(documents(spark, rows)).collect()
    assert all(0 <= r.copies <= 3 for r in got) and len(got) == len(rows)
    for i in range(3):
        of = [r for r in got if r.doc_id // 1000 == i]
        assert sum(r.taken for r in of) == pytest.approx(of[0].target, rel=0.02)


def test_rounding_keeps_the_sum_and_the_chances(spark):
    units = spark.range(4000).selectExpr("id as row", "'s' as source", "1L as size", "0.3D as part")
    extra = [r.extra for r in pivotal_rounding(units, block=16).collect()]
    assert len(extra) == 4000 and sum(extra) == pytest.approx(1200, abs=1)


def test_empty_table(spark):
    assert mix_sources(documents(spark, [])).count() == 0
