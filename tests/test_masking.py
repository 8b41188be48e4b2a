"""Copies of the tables for testers."""

from collections import defaultdict

import pytest

from ledgerlake.operators.masking import MASKED, PASSWORDS
from ledgerlake.plans import tables, users
from ledgerlake.sources.schemas import ID_COLUMN, WIDTHS
from ledgerlake.sources.tables import typed_scan
from tests.conftest import sf_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_only_masked_values_change_and_alike_everywhere(spark, scale, out_dir):
    d = sf_dir(scale)
    clients = tables.mask_bank_tables(spark, d, secret="made up for this test", out_dir=out_dir)
    new_of = defaultdict(dict)
    for table in tables.MASKED_TABLES:
        key = ID_COLUMN.get(table, "seq")
        old, new = (sorted(typed_scan(spark, x, table).dropDuplicates([key]).collect(), key=lambda r: r[key]) for x in (d, out_dir))
        assert len(old) == len(new) and typed_scan(spark, d, table).count() == typed_scan(spark, out_dir, table).count()
        for a, b in zip(old, new):
            for c in a.asDict():
                if c in MASKED or c in PASSWORDS or c == "hashed_password":
                    group = "password" if c in PASSWORDS else c
                    assert new_of[group].setdefault(a[c], b[c]) == b[c]
                    assert (a[c] is None) == (b[c] is None) and len(b[c] or "") <= WIDTHS.get(c, 32)
                else:
                    assert a[c] == b[c]
    for column, found in new_of.items():
        found.pop(None, None)
        assert len(set(found.values())) == len(found) and found.keys().isdisjoint(found.values()), column
    again = tables.mask_bank_tables(spark, d, secret="made up for this test")
    other = tables.mask_bank_tables(spark, d)
    assert sorted(map(str, again.collect())) == sorted(map(str, clients.collect()))
    assert other.join(clients, "last_name").count() == 0


def test_logins_succeed_and_fail_as_before(spark, out_dir):
    d = sf_dir("sf0.01")
    tables.mask_bank_tables(spark, d, out_dir=out_dir)
    before, after = (users.verify_logins(spark, x) for x in (d, out_dir))
    kept = [c for c in before.columns if c != "username"]
    assert sorted(map(str, before.select(kept).collect())) == sorted(map(str, after.select(kept).collect()))
