"""Plain-Python sequential replays used as brute-force references in tests."""

import hashlib
import os

import pyarrow.parquet as pq


def rows(tables_dir, table):
    """All rows of a stored table as dicts, with '' read as None."""
    t = pq.read_table(os.path.join(tables_dir, f"{table}.parquet")).to_pylist()
    return [{k: (None if v == "" else v) for k, v in r.items()} for r in t]


def distinct_by_seq(rs):
    seen = {}
    for r in rs:
        seen.setdefault(r["seq"], r)
    return [seen[s] for s in sorted(seen)]


def sha(s):
    return hashlib.sha256(s.encode("utf-8")).digest()


def whole_seconds(ts):
    return ts.replace(microsecond=0)


def replay_create_users(tables_dir):
    users = rows(tables_dir, "bank_users")
    known = {c["client_id"] for c in rows(tables_dir, "bank_clients")}
    held_c = {u["client_id"] for u in users}
    held_u = {u["username"] for u in users}
    next_id = max((u["user_id"] for u in users), default=0)
    out, rejects = [], {}
    reqs = [r for r in distinct_by_seq(rows(tables_dir, "change_requests")) if r["kind"] == "create_user"]
    for r in reqs:
        c, u, p = r["client_id"], r["username"], r["password"]
        if c is None or c not in known or u is None or len(u.encode()) > 100 or p is None:
            rejects[r["seq"]] = None
        elif c in held_c or u in held_u:
            rejects[r["seq"]] = -20023
        else:
            held_c.add(c)
            held_u.add(u)
            next_id += 1
            out.append((next_id, c, u, sha(p), None, whole_seconds(r["ts"])))
    return out, rejects


def replay_change_passwords(tables_dir):
    users = {u["user_id"]: dict(u) for u in rows(tables_dir, "bank_users")}
    rejects = {}
    reqs = [r for r in distinct_by_seq(rows(tables_dir, "change_requests")) if r["kind"] == "change_password"]
    for r in reqs:
        uid = r["user_id"]
        if uid is None or uid not in users or r["new_password"] is None:
            rejects[r["seq"]] = None
            continue
        old = r["password"]
        if old is None or sha(old) != users[uid]["hashed_password"]:
            rejects[r["seq"]] = -20022
            continue
        users[uid]["hashed_password"] = sha(r["new_password"])
        users[uid]["last_password_change"] = whole_seconds(r["ts"])
    return users, rejects


def _cents(d):
    from decimal import ROUND_HALF_UP, Decimal

    return int((Decimal(d).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) * 100))


def rate_at(quotes, cf, ct, ts):
    best = None
    for q in quotes.get((cf, ct), []):
        if q["effective_date"] <= ts and (best is None or q["effective_date"] > best["effective_date"]):
            best = q
    return None if best is None else best["rate"]


def replay_transfers(tables_dir, accounts=None, rates=None):
    """Sequential replay of the transfer requests: {seq: (accepted, code, rate, credited_cents)}
    and the final balances in cents."""
    from decimal import ROUND_HALF_UP, Decimal

    accounts = accounts or {a["account_id"]: a for a in rows(tables_dir, "accounts")}
    bal = {k: _cents(a["balance"]) for k, a in accounts.items()}
    quotes = {}
    for q in rates or rows(tables_dir, "exchange_rates"):
        quotes.setdefault((q["currency_from"], q["currency_to"]), []).append(q)
    out = {}
    for r in distinct_by_seq(rows(tables_dir, "transfer_requests")):
        src, dst, amount = r["from_account_id"], r["to_account_id"], r["amount"]
        if src is None or src not in accounts:
            out[r["seq"]] = (False, -20001, None, None)
            continue
        if dst not in accounts:
            out[r["seq"]] = (False, -20002, None, None)
            continue
        amt = None if amount is None else _cents(amount)
        if amt is not None and bal[src] < amt:
            out[r["seq"]] = (False, -20003, None, None)
            continue
        cf, ct = accounts[src]["currency"], accounts[dst]["currency"]
        if cf is None or ct is None or cf == ct:
            rate = Decimal("1.0000")
        else:
            rate = rate_at(quotes, cf, ct, r["ts"])
        if rate is None:
            out[r["seq"]] = (False, -20004, None, None)
            continue
        if amt is None:
            out[r["seq"]] = (False, None, None, None)
            continue
        credited = int(((Decimal(amt) / 100 * rate).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) * 100)
        bal[src] -= amt
        bal[dst] += credited
        out[r["seq"]] = (True, None, rate, credited)
    return out, bal


def replay_account_changes(tables_dir, before=lambda request, accounts: None):
    """Apply add/update/delete_account requests one by one in seq order, calling ``before`` ahead of each."""
    accounts = {a["account_id"]: dict(a) for a in rows(tables_dir, "accounts")}
    clients = {c["client_id"] for c in rows(tables_dir, "bank_clients")}
    refs = set()
    for t in rows(tables_dir, "account_transactions"):
        refs.add(t["from_account_id"])
        refs.add(t["to_account_id"])
    next_id = max(accounts, default=0)
    rejects = {}

    def balance_bad(r):
        b = r["balance"]
        return (b is None or abs(_cents(b)) >= 10 ** 15 or r["currency"] is None
                or len(r["currency"].encode()) > 3
                or (r["account_name"] is not None and len(r["account_name"].encode()) > 200))

    from decimal import Decimal

    for r in distinct_by_seq(rows(tables_dir, "change_requests")):
        k = r["kind"]
        if k in ("add_account", "update_account", "delete_account"):
            before(r, accounts)
        if k == "add_account":
            num = r["account_number"]
            held = {a["account_number"] for a in accounts.values()}
            if (r["client_id"] is None or r["client_id"] not in clients or num is None
                    or len(num.encode()) > 50 or balance_bad(r) or num in held):
                rejects[r["seq"]] = -20010
                continue
            next_id += 1
            accounts[next_id] = {"account_id": next_id, "client_id": r["client_id"], "account_number": num,
                                 "balance": Decimal(_cents(r["balance"])) / 100, "currency": r["currency"],
                                 "account_name": r["account_name"]}
        elif k == "update_account":
            a = accounts.get(r["account_id"])
            if a is None:
                continue
            if balance_bad(r):
                rejects[r["seq"]] = -20011
                continue
            a.update(balance=Decimal(_cents(r["balance"])) / 100, currency=r["currency"],
                     account_name=r["account_name"])
        elif k == "delete_account":
            if r["account_id"] not in accounts:
                continue
            if r["account_id"] in refs:
                rejects[r["seq"]] = -20012
                continue
            del accounts[r["account_id"]]
    return accounts, rejects


def replay_change_batch(tables_dir):
    """Apply every change-request kind one by one in seq order."""
    from decimal import ROUND_HALF_UP, Decimal

    accounts = {a["account_id"]: dict(a) for a in rows(tables_dir, "accounts")}
    clients = {c["client_id"]: dict(c) for c in rows(tables_dir, "bank_clients")}
    users = {u["user_id"]: dict(u) for u in rows(tables_dir, "bank_users")}
    rates = rows(tables_dir, "exchange_rates")
    employees = {e["employee_id"]: dict(e) for e in rows(tables_dir, "employees")}
    departments = {d["department_id"] for d in rows(tables_dir, "departments")}
    moves_hw = max((m["movement_id"] for m in rows(tables_dir, "employee_department_movements")), default=0)
    refs = set()
    for t in rows(tables_dir, "account_transactions"):
        refs.update((t["from_account_id"], t["to_account_id"]))
    ids = {"a": max(accounts, default=0), "c": max(clients, default=0), "u": max(users, default=0)}
    rejects, moves = {}, []

    def blen(s):
        return 0 if s is None else len(s.encode())

    def bad_balance(r):
        return (r["balance"] is None or abs(_cents(r["balance"])) >= 10 ** 15 or r["currency"] is None
                or blen(r["currency"]) > 3 or blen(r["account_name"]) > 200)

    def bad_client(r):
        return (r["first_name"] is None or r["last_name"] is None or r["address"] is None
                or r["mobile_phone"] is None or blen(r["first_name"]) > 50 or blen(r["last_name"]) > 50
                or blen(r["middle_name"]) > 50 or blen(r["mobile_phone"]) > 20 or blen(r["email"]) > 100)

    fields = ["first_name", "last_name", "middle_name", "address", "mobile_phone", "email"]
    for r in distinct_by_seq(rows(tables_dir, "change_requests")):
        k, s = r["kind"], r["seq"]
        if k == "add_account":
            if (r["client_id"] not in clients or r["account_number"] is None or blen(r["account_number"]) > 50
                    or bad_balance(r) or r["account_number"] in {a["account_number"] for a in accounts.values()}):
                rejects[s] = -20010
                continue
            ids["a"] += 1
            accounts[ids["a"]] = {"account_id": ids["a"], "client_id": r["client_id"],
                                  "account_number": r["account_number"],
                                  "balance": Decimal(_cents(r["balance"])) / 100,
                                  "currency": r["currency"], "account_name": r["account_name"]}
        elif k == "update_account":
            if r["account_id"] in accounts:
                if bad_balance(r):
                    rejects[s] = -20011
                else:
                    accounts[r["account_id"]].update(balance=Decimal(_cents(r["balance"])) / 100,
                                                     currency=r["currency"], account_name=r["account_name"])
        elif k == "delete_account":
            if r["account_id"] in accounts:
                if r["account_id"] in refs:
                    rejects[s] = -20012
                else:
                    del accounts[r["account_id"]]
        elif k == "add_client":
            if bad_client(r):
                rejects[s] = -20013
                continue
            ids["c"] += 1
            clients[ids["c"]] = {"client_id": ids["c"], **{f: r[f] for f in fields}, "status": "standard"}
        elif k == "update_client":
            if r["client_id"] in clients:
                if bad_client(r):
                    rejects[s] = -20014
                else:
                    clients[r["client_id"]].update({f: r[f] for f in fields})
        elif k == "delete_client":
            c = r["client_id"]
            if c in clients:
                if any(a["client_id"] == c for a in accounts.values()) or any(
                        u["client_id"] == c for u in users.values()):
                    rejects[s] = -20015
                else:
                    del clients[c]
        elif k == "create_user":
            c, name, pw = r["client_id"], r["username"], r["password"]
            if c is None or c not in clients or name is None or blen(name) > 100 or pw is None:
                rejects[s] = None
            elif any(u["client_id"] == c or u["username"] == name for u in users.values()):
                rejects[s] = -20023
            else:
                ids["u"] += 1
                users[ids["u"]] = {"user_id": ids["u"], "client_id": c, "username": name,
                                   "hashed_password": sha(pw), "last_login": None,
                                   "last_password_change": whole_seconds(r["ts"])}
        elif k == "change_password":
            u = users.get(r["user_id"])
            if u is None or r["new_password"] is None:
                rejects[s] = None
            elif r["password"] is None or sha(r["password"]) != u["hashed_password"]:
                rejects[s] = -20022
            else:
                u.update(hashed_password=sha(r["new_password"]), last_password_change=whole_seconds(r["ts"]))
        elif k == "upsert_rate":
            cf, ct, rate, eff = r["currency_from"], r["currency_to"], r["rate"], r["effective_date"]
            if (cf is None or ct is None or rate is None or eff is None or blen(cf) > 3 or blen(ct) > 3
                    or abs(rate.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)) >= 10 ** 6):
                rejects[s] = -20016
                continue
            rates = [q for q in rates if (q["currency_from"], q["currency_to"], q["effective_date"]) != (cf, ct, eff)]
            rates.append({"currency_from": cf, "currency_to": ct, "effective_date": eff,
                          "rate": rate.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)})
        elif k == "move_employee":
            e = employees.get(r["employee_id"])
            if e is None or r["department_id"] not in departments:
                rejects[s] = None
                continue
            moves_hw += 1
            moves.append((moves_hw, e["employee_id"], e["department_id"], r["department_id"],
                          whole_seconds(r["ts"])))
            e["department_id"] = r["department_id"]
    return {"accounts": accounts, "bank_clients": clients, "bank_users": users, "exchange_rates": rates,
            "moves": moves}, rejects
