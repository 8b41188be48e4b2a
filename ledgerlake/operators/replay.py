"""Replay of interleaved account changes in seq order, as sets.

Within one batch an add_account, update_account or delete_account sees the
effect of every earlier request: an update after a delete does nothing, a
delete of an account added earlier in the batch removes it, an account
number is free again once its holder is deleted. Rather than apply requests
one by one, the replay keeps for every account the seq interval in which it
exists ([born, died); NULL born = stored before the batch) and derives all
decisions from joins against those intervals:

* an add is accepted when its fields pass, its client exists at its seq and
  no account holds its number at its seq; accepted adds get ids in seq order;
* a delete removes an account existing at its seq unless settled
  transactions refer to it (then it is refused), and an account dies at the
  first delete that removes it;
* an update overwrites an account existing at its seq; the last one before
  the account dies wins.

Add acceptance depends on deaths and deaths on ids, which depend on earlier
acceptances only, so iterating from "every well-formed add is accepted"
reaches the sequential answer; each pass is a handful of keyed joins.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import digits_before_point
from ledgerlake.operators.changes import cents, first_failure, too_wide
from ledgerlake.operators.ids import assign_ids, high_water_mark
from ledgerlake.operators.quality import referenced_accounts
from ledgerlake.sources.schemas import (
    ERR_ADD_ACCOUNT, ERR_DELETE_ACCOUNT, ERR_UPDATE_ACCOUNT, SCHEMAS,
)
from ledgerlake.sources.tables import materialize

ACCOUNT_COLUMNS = [f.name for f in SCHEMAS["accounts"].fields]


def alive_at(born: Column, died: Column, seq: Column) -> Column:
    """The interval [born, died) contains seq; NULL born is before the batch."""
    return (born.isNull() | (born < seq)) & (died.isNull() | (died > seq))


def static_timeline(table: DataFrame, key: str) -> DataFrame:
    """Rows stored before the batch, alive throughout it."""
    return table.select(
        F.col(key).alias("_tid"), F.lit(None).cast("long").alias("_born"), F.lit(None).cast("long").alias("_died")
    ).distinct()


class AccountReplay(NamedTuple):
    table: DataFrame
    rejects: DataFrame
    timeline: DataFrame  # account_id, client_id, born, died
    accepted: DataFrame  # seq and _ok of every well-formed add_account


def _balance_problems() -> list[tuple[Column, str]]:
    return [
        (F.col("balance").isNull(), "balance is missing"),
        (digits_before_point(F.col("balance"), 2) > 13, "balance does not fit 13 digits before the point"),
        (F.col("currency").isNull(), "currency is missing"),
        (too_wide("currency"), "currency is longer than 3 bytes"),
        (too_wide("account_name"), "account name is longer than 200 bytes"),
    ]


def replay_accounts(accounts: DataFrame, client_timeline: DataFrame, transactions: DataFrame,
                    requests: DataFrame, high_water: int | None = None,
                    accepted: DataFrame | None = None) -> AccountReplay:
    """Apply add/update/delete_account requests (distinct seqs) in seq order.

    ``client_timeline`` (``_tid``, ``_born``, ``_died``) says when each client
    exists; use :func:`static_timeline` when clients do not change. New ids go
    on from ``high_water``, by default the largest id in ``accounts``. The search
    for the adds that pass starts from ``accepted``, the answer to a similar
    batch, or else from all.
    """
    adds = requests.where(F.col("kind") == "add_account")
    upd = requests.where(F.col("kind") == "update_account")
    dels = requests.where((F.col("kind") == "delete_account") & F.col("account_id").isNotNull())

    clients = client_timeline.select(F.col("_tid").alias("_cid"), F.col("_born").alias("_cb"),
                                     F.col("_died").alias("_cd"))
    a = adds.join(clients, (adds["client_id"] == clients["_cid"]) & alive_at(F.col("_cb"), F.col("_cd"), adds["seq"]),
                  "left")
    a = a.withColumn("_reason", first_failure([
        (F.col("client_id").isNull(), "client is missing"),
        (F.col("_cid").isNull(), "client does not exist"),
        (F.col("account_number").isNull(), "account number is missing"),
        (too_wide("account_number"), "account number is longer than 50 bytes"),
        *_balance_problems(),
    ])).select("seq", "client_id", "account_number", cents("balance").alias("balance"), "currency",
               "account_name", "_reason").dropDuplicates(["seq"])
    a = materialize(a)
    well_formed = a.where(F.col("_reason").isNull())

    refs = referenced_accounts(transactions).select(F.col("account_id").alias("_ref"))
    hw = high_water_mark(accounts, "account_id") if high_water is None else high_water
    stored = accounts.select(
        "account_id", "account_number", "client_id", F.lit(None).cast("long").alias("born")
    )

    if accepted is None:
        accepted = well_formed.select("seq").withColumn("_ok", F.lit(True))
    else:
        accepted = materialize(well_formed.select("seq").join(accepted, "seq", "left").select("seq", F.coalesce("_ok", F.lit(True)).alias("_ok")))
    while True:
        acc_adds = well_formed.join(accepted.where("_ok").select("seq"), "seq", "left_semi")
        new = assign_ids(acc_adds, "seq", hw, "account_id")
        every = stored.unionByName(new.select("account_id", "account_number", "client_id",
                                              F.col("seq").alias("born")))
        # First delete that finds the account alive and unreferenced kills it.
        d = dels.select(F.col("seq").alias("_dseq"), F.col("account_id").alias("_did"))
        hits = every.join(d, (every["account_id"] == d["_did"])
                          & (every["born"].isNull() | (every["born"] < d["_dseq"])), "inner")
        hits = hits.join(refs, hits["account_id"] == refs["_ref"], "left_anti")
        deaths = hits.groupBy("account_id").agg(F.min("_dseq").alias("died"))
        timeline = materialize(every.join(deaths, "account_id", "left"))
        # An add is refused while another account holds its number.
        holders = timeline.select(F.col("account_number").alias("_num"), F.col("born").alias("_hb"),
                                  F.col("died").alias("_hd"), F.col("account_id").alias("_hid"))
        mine = new.select(F.col("seq").alias("_mseq"), F.col("account_id").alias("_mine"))
        w = well_formed.join(mine, well_formed["seq"] == mine["_mseq"], "left")
        clash = w.join(holders, (w["account_number"] == holders["_num"])
                       & alive_at(F.col("_hb"), F.col("_hd"), w["seq"])
                       & (F.col("_mine").isNull() | (F.col("_hid") != F.col("_mine"))), "left_semi")
        nxt = well_formed.select("seq").join(
            clash.select("seq").withColumn("_clash", F.lit(True)), "seq", "left"
        ).select("seq", F.col("_clash").isNull().alias("_ok"))
        nxt = materialize(nxt)
        changed = nxt.join(accepted.withColumnRenamed("_ok", "_was"), "seq").where(F.col("_ok") != F.col("_was"))
        accepted = nxt
        if changed.limit(1).count() == 0:
            break

    new_rows = new.select(*ACCOUNT_COLUMNS, F.col("seq").alias("born"))
    base = accounts.select(*ACCOUNT_COLUMNS, F.lit(None).cast("long").alias("born")).unionByName(new_rows)
    died = timeline.select("account_id", "died")
    base = base.join(died, "account_id", "left")

    # Updates of accounts alive at their seq; the last one wins.
    life = base.select(F.col("account_id").alias("_uid"), F.col("born").alias("_ub"), F.col("died").alias("_ud"))
    u = upd.join(life, (upd["account_id"] == life["_uid"]) & alive_at(F.col("_ub"), F.col("_ud"), upd["seq"]),
                 "left_semi")
    u = u.withColumn("_reason", first_failure(_balance_problems()))
    valid = u.where(F.col("_reason").isNull()).withColumn("balance", cents("balance"))
    last = valid.groupBy("account_id").agg(
        F.max_by(F.struct("balance", "currency", "account_name"), "seq").alias("_new")
    ).select(F.col("account_id").alias("_key"), "_new")
    t = base.where(F.col("died").isNull()).join(last, F.col("account_id") == F.col("_key"), "left")
    hit = F.col("_key").isNotNull()
    table = t.select(*[
        F.when(hit, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in ("balance", "currency", "account_name")
        else F.col(c) for c in ACCOUNT_COLUMNS
    ])

    # Refusals: bad adds, bad updates of live accounts, deletes of live but
    # referenced accounts.
    add_rej = a.join(accepted.where("_ok").select("seq"), "seq", "left_anti").select(
        "seq", F.lit(ERR_ADD_ACCOUNT).cast("int").alias("error_code"),
        F.coalesce(F.col("_reason"), F.lit("account number is already taken")).alias("reason"),
    )
    upd_rej = u.where(F.col("_reason").isNotNull()).select(
        "seq", F.lit(ERR_UPDATE_ACCOUNT).cast("int").alias("error_code"), F.col("_reason").alias("reason")
    )
    lv = base.select(F.col("account_id").alias("_lid"), F.col("born").alias("_lb"), F.col("died").alias("_ld"))
    live_dels = dels.join(lv, (dels["account_id"] == lv["_lid"]) & alive_at(F.col("_lb"), F.col("_ld"), dels["seq"]),
                          "left_semi")
    del_rej = live_dels.join(refs, live_dels["account_id"] == refs["_ref"], "left_semi").select(
        "seq", F.lit(ERR_DELETE_ACCOUNT).cast("int").alias("error_code"),
        F.lit("account is referenced by settled transactions").alias("reason"),
    )
    tl = base.select("account_id", "client_id", "born", "died")
    return AccountReplay(table, add_rej.unionByName(upd_rej).unionByName(del_rej), tl, accepted)


class BatchReplay(NamedTuple):
    """Next snapshots of every changed table, new movement log rows and all refusals of one batch."""

    tables: dict
    rejects: DataFrame
    moves: DataFrame


def _client_problems() -> list[tuple[Column, str]]:
    from ledgerlake.operators.changes import _client_checks

    return _client_checks()


def replay_change_batch(tables: dict, requests: DataFrame) -> BatchReplay:
    """Replay one batch of every change-request kind in seq order.

    Kinds touch five families of rows that only meet through existence:
    an account or a user needs its client alive, and a client cannot be
    deleted while one of its accounts or users is alive. New clients' ids are
    fixed by the add_client requests alone; client deaths are iterated with
    the account replay and the user creations until no request for an account
    or a user is affected any more, which is the sequential answer. Rates and
    staff moves are independent.
    """
    from ledgerlake.operators import changes as ch
    from ledgerlake.operators import users as us
    from ledgerlake.sources.tables import with_defaults

    secret = requests.dropDuplicates(["seq"])  # has plain passwords, so it is never stored
    reqs = materialize(secret.drop("password", "new_password"), "requests")
    kind = F.col("kind")
    clients, users = tables["bank_clients"], tables["bank_users"]

    # Client births: every well-formed add_client is accepted.
    adds = reqs.where(kind == "add_client").withColumn("_reason", first_failure(_client_problems()))
    ok_adds = adds.where(F.col("_reason").isNull()).select("seq", *ch.CLIENT_FIELDS)
    new_clients = materialize(assign_ids(ok_adds, "seq", high_water_mark(clients, "client_id"), "client_id"))
    births = clients.select("client_id", F.lit(None).cast("long").alias("born")).unionByName(
        new_clients.select("client_id", F.col("seq").alias("born"))
    )
    dels = reqs.where((kind == "delete_client") & F.col("client_id").isNotNull()).select(
        F.col("seq").alias("_dseq"), F.col("client_id").alias("_dcid"))
    acc_reqs = reqs.where(kind.isin("add_account", "update_account", "delete_account"))
    user_reqs = secret.where(kind == "create_user")
    needs_client = reqs.where(kind.isin("add_account", "create_user")).select("seq", "client_id")

    deaths = dels.select(F.col("_dcid").alias("client_id"), F.col("_dseq").alias("died")).limit(0)
    accepted = None
    while True:
        tl = births.select(F.col("client_id").alias("_tid"), F.col("born").alias("_born"))
        tl = tl.join(deaths.select(F.col("client_id").alias("_tid"), F.col("died").alias("_died")), "_tid", "left")
        tl = materialize(tl)
        acc = replay_accounts(tables["accounts"], tl, tables["account_transactions"], acc_reqs, accepted=accepted)
        accepted = acc.accepted
        usr = us.create_users(users, None, user_reqs, client_timeline=tl)
        acct_life = materialize(acc.timeline.select(
            F.col("client_id").alias("_ac"), F.col("born").alias("_ab"), F.col("died").alias("_ad")))
        user_life = materialize(users.select(F.col("client_id").alias("_uc"), F.lit(None).cast("long").alias("_ub"))
                                .unionByName(usr.result.select(F.col("client_id").alias("_uc"),
                                                               F.col("born").alias("_ub"))))
        alive = births.select(F.col("client_id").alias("_bc"), F.col("born").alias("_bb"))
        cand = dels.join(alive, (dels["_dcid"] == alive["_bc"])
                         & (alive["_bb"].isNull() | (alive["_bb"] < dels["_dseq"])), "left_semi")
        by_acct = cand.join(acct_life, (cand["_dcid"] == acct_life["_ac"])
                            & alive_at(acct_life["_ab"], acct_life["_ad"], cand["_dseq"]), "left_semi")
        by_user = cand.join(user_life, (cand["_dcid"] == user_life["_uc"])
                            & (user_life["_ub"].isNull() | (user_life["_ub"] < cand["_dseq"])), "left_semi")
        free = cand.join(by_acct.select("_dseq"), "_dseq", "left_anti").join(by_user.select("_dseq"), "_dseq", "left_anti")
        nxt = materialize(free.groupBy(F.col("_dcid").alias("client_id")).agg(F.min("_dseq").alias("died")))
        moved = nxt.join(deaths.withColumnRenamed("died", "_was"), "client_id", "full_outer").where(
            ~F.col("died").eqNullSafe(F.col("_was"))).select("client_id", F.least("died", "_was").alias("_from"))
        affected = needs_client.join(moved, "client_id").where("seq > _from").limit(1).count()
        deaths = nxt
        if not affected:
            break

    # Clients: updates of live clients, last one wins; deleted ones removed.
    life = births.join(deaths, "client_id", "left")
    upd = reqs.where(kind == "update_client")
    lv = life.select(F.col("client_id").alias("_lc"), F.col("born").alias("_lb"), F.col("died").alias("_ld"))
    live_upd = upd.join(lv, (upd["client_id"] == lv["_lc"]) & alive_at(lv["_lb"], lv["_ld"], upd["seq"]),
                        "left_semi").withColumn("_reason", first_failure(_client_problems()))
    updates = ch.latest_per_key(live_upd.where(F.col("_reason").isNull()), "client_id", ch.CLIENT_FIELDS)
    all_clients = clients.unionByName(
        with_defaults(new_clients.withColumn("status", F.lit("standard")), "bank_clients").select(*clients.columns)
    )
    kept = all_clients.join(deaths.select(F.col("client_id").alias("_gone")),
                            F.col("client_id") == F.col("_gone"), "left_anti")
    next_clients = ch.overwrite(kept, "client_id", updates, ch.CLIENT_FIELDS)
    live_dels = reqs.where((kind == "delete_client") & F.col("client_id").isNotNull())
    live_dels = live_dels.join(lv, (live_dels["client_id"] == lv["_lc"])
                               & alive_at(lv["_lb"], lv["_ld"], live_dels["seq"]), "left_semi")
    killed = deaths.select(F.col("died").alias("seq"))
    client_rejects = [
        ch.rejects_of(adds, ch.ERR_ADD_CLIENT),
        ch.rejects_of(live_upd, ch.ERR_UPDATE_CLIENT),
        live_dels.join(killed, "seq", "left_anti").select(
            "seq", F.lit(ch.ERR_DELETE_CLIENT).cast("int").alias("error_code"),
            F.lit("client still owns an account or an online user").alias("reason")),
    ]

    # Users: password changes see users created earlier in the batch.
    all_users = usr.users
    born = users.select("user_id", F.lit(None).cast("long").alias("_ub")).unionByName(
        usr.result.select("user_id", F.col("born").alias("_ub")))
    cp = secret.where(kind == "change_password")
    cp_known = cp.join(born, (cp["user_id"] == born["user_id"]) & (born["_ub"].isNull() | (born["_ub"] < cp["seq"])),
                       "left_semi")
    cp_early = cp.where(F.col("user_id").isNotNull()).join(cp_known.select("seq"), "seq", "left_anti").select(
        "seq", F.lit(None).cast("int").alias("error_code"), F.lit("user does not exist").alias("reason"))
    pw = us.change_passwords(all_users, cp_known.unionByName(cp.where(F.col("user_id").isNull())))

    rates = ch.upsert_exchange_rates(tables["exchange_rates"], reqs.where(kind == "upsert_rate"))
    moves = ch.department_movements(tables["employees"], tables["departments"],
                                    tables["employee_department_movements"], reqs.where(kind == "move_employee"))
    out = {
        "accounts": acc.table,
        "bank_clients": next_clients,
        "bank_users": pw.users,
        "exchange_rates": rates.table,
        "employees": moves.employees,
        "employee_department_movements": tables["employee_department_movements"].unionByName(moves.log_rows),
    }
    rejects = acc.rejects
    for r in client_rejects + [usr.rejects, cp_early, pw.rejects, rates.rejects, moves.rejects]:
        rejects = rejects.unionByName(r)
    return BatchReplay(out, rejects, moves.log_rows)
