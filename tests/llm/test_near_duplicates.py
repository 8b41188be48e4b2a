import random
import re

from pyspark.sql import functions as F

from ledgerlake.llm.near_duplicates import near_duplicates, near_links, simhash
from tests.llm.rows import LONG, ODD, documents


def plain_components(prints, most):
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in prints:
        for b in prints:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= most:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {p: find(p) for p in prints}


def test_fingerprint_equals_a_count_of_bits_over_spark_hashes(spark):
    for text in ["", "One", "a b C d e d e d", "ÀB c\x0bd e f É g", LONG[:5000]]:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        rows = spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()
        want = sum(1 << b for b in range(64) if 2 * sum(r[0] >> b & 1 for r in rows) > len(rows) > 0)
        assert simhash(text.encode()) & (2**64 - 1) == want


def test_links_connect_what_brute_force_connects(spark):
    from ledgerlake.llm.components import components

    rng = random.Random(5)
    prints = {0, -1, 1}
    for _ in range(60):
        p = rng.getrandbits(64) - 2**63
        for _ in range(rng.choice([1, 1, 8, 25])):
            prints.add(p)
            for _ in range(rng.choice([1, 2, 3])):
                p ^= 1 << rng.randrange(63)
    df = spark.createDataFrame([(p,) for p in prints], "print long")
    for most in (0, 2, 4):
        want = plain_components(sorted(prints), most)
        got = {p: p for p in prints} | dict(components(near_links(df, most)).collect())
        assert got == want


def test_odd_rows(spark):
    rows = near_duplicates(documents(spark)).collect()
    assert len(rows) == len(ODD)
    assert {r.component_id for r in rows if r.fingerprint == "0" * 16} == {3}
    by_id = {r.doc_id: r.component_id for r in rows}
    assert by_id[1] == 1 and by_id[7] == by_id[8] == by_id[9] == 7
    assert sum(r.kept for r in rows) == len({(r.component_id, r.fingerprint if r.component_id is None else 0) for r in rows})


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
