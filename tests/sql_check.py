"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import decimal
import glob
import os

import duckdb


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("num", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("num", decimal.Decimal(repr(v)).normalize())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bin", bytes(v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("num", decimal.Decimal(v).normalize())
    return (type(v).__name__, v)


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_matches_sql(df, tables_dir: str, sql: str):
    cols, expected = duck_rows(tables_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = normalized([tuple(r) for r in df.collect()])
    exp = normalized(expected)
    if got != exp:
        gs, es = set(got), set(exp)
        extra = [r for r in got if r not in es][:5]
        missing = [r for r in exp if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(exp)} expected; extra={extra}; missing={missing}"
        )
