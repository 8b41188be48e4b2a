"""Records of one person: finding and merging them."""

import unicodedata
from collections import defaultdict

import pytest

from ledgerlake.functions.text import fold, folded
from ledgerlake.operators.duplicates import duplicate_clients
from ledgerlake.operators.groups import connected_groups
from ledgerlake.plans import clients
from ledgerlake.sources.schemas import SCHEMAS
from ledgerlake.sources.tables import typed_scan
from tests import models
from tests.conftest import sf_dir


def plain_groups(people):
    """{client_id: person_id} of clients with a match, by joining sets one by one."""
    leader = {p["client_id"]: p["client_id"] for p in people}

    def find(c):
        while leader[c] != c:
            c = leader[c]
        return c

    seen = {}
    for p in people:
        first, last, mail = (fold(p[c]) for c in ("first_name", "last_name", "email"))
        phone = "".join(c for c in p["mobile_phone"] or "" if c in "0123456789") or None
        for kind, contact in (("mail", mail), ("phone", phone)):
            if first and last and contact:
                a, b = find(p["client_id"]), find(seen.setdefault((kind, first, last, contact), p["client_id"]))
                leader[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for c in leader:
        groups[find(c)].append(c)
    return {c: (person, len(cs)) for person, cs in groups.items() for c in cs if len(cs) > 1}


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_groups_equal_joining_one_by_one(spark, scale):
    d = sf_dir(scale)
    got = {r.client_id: (r.person_id, r.records) for r in clients.duplicate_clients(spark, d).collect()}
    assert got == plain_groups(models.rows(d, "bank_clients"))
    assert got or scale == "odd"


def test_chains_spellings_and_a_shared_phone(spark):
    def person(i, mail, phone, first="Zoë", last="Ray"):
        return (i, first, last, None, "x", phone, mail, None)

    rows = [person(5, "a@x", "1"), person(4, "a@x ", "2"), person(3, None, "+2"), person(9, "", "n/a"), person(8, None, "n/a"),
            person(7, "A@X", None, unicodedata.normalize("NFD", " ZOË"), "ray\t"), person(6, "a@x", "1", None)]
    rows += [person(i, None, "0 88", "Eva") for i in range(100, 2100)]
    table = spark.createDataFrame(rows, SCHEMAS["bank_clients"])
    got = {r.client_id: (r.person_id, r.records) for r in duplicate_clients(table).collect()}
    assert got == {i: (3, 4) for i in (3, 4, 5, 7)} | {i: (100, 2000) for i in range(100, 2100)}


@pytest.mark.parametrize("order", ["falling", "mixed"])
def test_a_long_chain_is_one_group(spark, order):
    names = [(i * 389) % 1000 for i in range(1000)] if order == "mixed" else list(range(1000))
    links = spark.createDataFrame(list(zip(names, names[1:])), "a long, b long")
    assert {(r.member, r.leader) for r in connected_groups(links).collect()} == {(i, 0) for i in range(1, 1000)}


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_merging_equals_a_plain_merge(spark, scale, out_dir):
    d = sf_dir(scale)
    people, stored_users = models.rows(d, "bank_clients"), models.rows(d, "bank_users")
    groups = plain_groups(people)
    of = {p["client_id"]: groups.get(p["client_id"], (p["client_id"],))[0] for p in people}
    records = defaultdict(list)
    for p in sorted(people, key=lambda p: p["client_id"]):
        records[of[p["client_id"]]].append(p)
    owned, held = defaultdict(int), defaultdict(list)
    for a in models.rows(d, "accounts"):
        owned[of.get(a["client_id"], a["client_id"])] += 1
    for u in stored_users:
        held[of.get(u["client_id"], u["client_id"])].append(u)
    got = {r.client_id: r for r in clients.merge_duplicate_clients(spark, d, out_dir=out_dir).collect()}
    assert got.keys() == records.keys()
    stays = {}
    for c, ps in records.items():
        for f in ("first_name", "last_name", "middle_name", "address", "mobile_phone", "email"):
            assert got[c][f] == next((p[f] for p in ps if p[f] is not None), None)
        vip = any(p["status"] == "VIP клиент" for p in ps)
        us = sorted(held[c], key=lambda u: (u["last_login"] is not None, u["last_login"], -u["user_id"])) if held[c] else []
        stays[c] = us[-1]["user_id"] if us else None
        assert (got[c].status, got[c].records, got[c].accounts, got[c].user_id) == (
            "VIP клиент" if vip else ps[0]["status"], len(ps), owned[c], stays[c])
    kept = {r.user_id for r in typed_scan(spark, out_dir, "bank_users").collect()}
    archived = {r.user_id for r in typed_scan(spark, out_dir, "inactive_users").collect()}
    assert kept.isdisjoint(archived) and kept | archived == {u["user_id"] for u in stored_users}
    assert clients.duplicate_clients(spark, out_dir).count() == 0


def test_folded_columns_share_one_python_worker(spark):
    names = spark.createDataFrame([(" Ana ", "ILIEVA", None)], "first string, last string, mail string")
    columns = names.select(*[folded(c).alias(c) for c in names.columns])
    assert columns._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert tuple(columns.first()) == ("ana", "ilieva", None)
