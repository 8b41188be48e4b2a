import random

import pytest

from ledgerlake.llm.repeats import without_repeats
from tests.llm.rows import ODD, documents


def brute_force(rows, width):
    """{(doc_id, text): (removed, runs, rest)} by looking at every window in order."""
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - width + 1):
            window = data[i:i + width]
            if window in seen:
                gone[i:i + width] = b"\1" * width
            seen.add(window)
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((doc_id, len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    return sorted(out, key=str)


def result(df):
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in df.collect()), key=str)


@pytest.mark.parametrize("width,gram", [(12, 5), (40, 20), (100, 50)])
def test_equals_brute_force(spark, width, gram):
    rng = random.Random(width)
    letters = "abcdé "
    passages = ["".join(rng.choices(letters, k=rng.choice([11, 12, 13, 99, 100, 101, 300]))) for _ in range(12)]
    rows = []
    for i in range(150):
        text = "".join(
            rng.choice(passages) if rng.random() < 0.4 else "".join(rng.choices(letters, k=rng.randrange(60)))
            for _ in range(rng.randrange(8))
        )
        rows.append((i * 7 % 150, text, None, None, 0, ""))
    rows += [(900, "a" * 700, None, None, 0, ""), (901, "ab" * 300, None, None, 0, ""), (902, "a" * 99, None, None, 0, "")]
    rows += [(903, rows[5][1][3:] + passages[0], None, None, 0, "")]
    got = result(without_repeats(documents(spark, rows), width, gram))
    assert got == brute_force([r[:2] for r in rows], width)


def test_odd_rows(spark):
    rows = without_repeats(documents(spark)).collect()
    assert len(rows) == len(ODD)
    by_id = {r.doc_id: r for r in rows}
    assert by_id[8].kept == b"" and by_id[8].n_spans == 1
    assert by_id[9].n_removed == by_id[9].n_bytes - 1 and bytes(by_id[9].kept) == b"x"
    assert by_id[3].n_bytes == by_id[4].n_bytes == 0


def test_empty_table(spark):
    assert without_repeats(documents(spark, [])).count() == 0
