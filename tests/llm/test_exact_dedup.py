import hashlib
from collections import defaultdict

import pytest

from ledgerlake.llm.exact_dedup import exact_duplicates
from tests.llm.rows import ODD, documents


@pytest.mark.parametrize("block_bytes", [64, 4096])
def test_equal_texts_keep_the_largest_id(spark, block_bytes):
    groups = defaultdict(list)
    for r in ODD:
        groups[r[1] or ""].append(r[0])
    order = lambda i: (i is not None, i or 0)
    want = sorted((
        (i, max(ids, key=order), len(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    ), key=str)
    rows = exact_duplicates(documents(spark), block_bytes).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows), key=str) == want
    assert sum(r.kept for r in rows) == len(groups)
    assert all(r.doc_id == r.keep_id for r in rows if r.kept)


def test_blocks_in_another_order_are_another_text(spark):
    rows = [(i, t, None, None, 0, "") for i, t in enumerate(["aabbcc", "aaccbb", "aabbcc", "aabbc", "aabbccaa"])]
    got = exact_duplicates(documents(spark, rows), 2).collect()
    assert {r.doc_id: r.keep_id for r in got} == {0: 2, 1: 1, 2: 2, 3: 3, 4: 4}


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0
