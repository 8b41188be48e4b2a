import os
from itertools import product

import numpy as np
import pytest

from ledgerlake.llm.subwords import Lattices, decode, encode, read_vocabulary, sample_segmentations
from tests.llm.rows import ODD, documents


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def all_paths(text, vocabulary):
    """Chance of every segmentation of an ASCII text whose pieces never reach across a space."""
    ids = {p: i for i, p in enumerate(vocabulary.pieces) if p and b" " not in p[1:] and i >= vocabulary.first_byte + 256}

    def cuts(rest):
        if not rest:
            return [()]
        return [(ids[rest[:n]], *more) for n in range(1, len(rest) + 1) if rest[:n] in ids for more in cuts(rest[n:])]

    paths = cuts(text)
    mass = np.exp([vocabulary.weights[list(p)].sum() for p in paths])
    return dict(zip(paths, mass / mass.sum(), strict=True))


def test_draws_without_replacement_follow_the_lattice(vocabulary):
    text = b"the on"
    want = all_paths(text, vocabulary)
    n, k = 8000, 3
    drawn = sample_segmentations([text] * n, np.arange(n, dtype=np.uint64) * np.uint64(7919), Lattices(vocabulary), k)
    draws = [[tuple(ids.tolist()) for ids, _, _ in d] for d in drawn]
    assert all(len(set(d)) == k for d in draws)
    for path, log_prob, _ in drawn[0]:
        assert np.exp(log_prob) == pytest.approx(want[tuple(path.tolist())], rel=1e-4)
    likely = sorted(want, key=want.get)[-4:]
    for a, b in product(likely, likely):
        if a != b:
            chance = want[a] * want[b] / (1 - want[a])
            seen = sum(d[0] == a and d[1] == b for d in draws) / n
            assert seen == pytest.approx(chance, abs=4 * (chance / n) ** 0.5 + 1e-3)
    # weighting each draw by its inclusion score gives unbiased sums
    total = [sum(np.exp(lp) / inc for _, lp, inc in d) for d in drawn]
    assert np.mean(total) == pytest.approx(1, abs=0.05)


def test_every_odd_text_decodes_exactly(spark, vocabulary):
    docs = documents(spark, ODD + [(20, "tab\tand ▁ mark  two  spaces \x00", None, None, 0, ""), (21, "x" * 3000, None, None, 0, "")])
    rows = decode(encode(docs, vocabulary), vocabulary).collect()
    texts = {(r[0], (r[1] or "").encode()) for r in docs.collect()}
    assert {(r.doc_id, bytes(r.body)) for r in rows} == texts
    assert all(0 < r.inclusion <= 1 and r.log_prob <= 1e-6 for r in rows)
    assert sum(r.doc_id in (3, 4) for r in rows) == 2
    again = encode(docs.repartition(5), vocabulary).collect()
    key = lambda r: (str(r.doc_id), r.sample, r.ids)
    assert sorted(map(key, again)) == sorted(map(key, rows))


def test_parts_of_a_very_long_text(spark, vocabulary):
    long = "une maison au bord du lac " * 50_000
    rows = decode(encode(documents(spark, [(1, long, None, None, 0, "")]), vocabulary, 1), vocabulary).orderBy("part").collect()
    assert len(rows) == 2 and b"".join(bytes(r.body) for r in rows) == long.encode()


def test_empty_table(spark, vocabulary):
    assert encode(documents(spark, []), vocabulary).count() == 0
