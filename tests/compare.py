"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("products", "prices", "product_changes", "house_sales", "name_lines")


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, "" if v is None else (str(type(v).__name__), v)) for v in row)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(normalize(v) for v in r) for r in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(normalize(v) for v in r) for r in df.collect()]


def same_value(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isnan(a) or math.isnan(b):
                return math.isnan(a) and math.isnan(b)
            return a == b if rel == 0 else math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_bag(df, tables_dir: str, sql: str, rel: float = 1e-9) -> None:
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(tables_dir, sql)
    assert s_names == d_names, f"columns differ: {s_names} vs {d_names}"
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} vs reference {len(d_rows)}"
    s_rows.sort(key=_key)
    d_rows.sort(key=_key)
    for i, (a, b) in enumerate(zip(s_rows, d_rows)):
        assert len(a) == len(b)
        for name, x, y in zip(s_names, a, b):
            assert same_value(x, y, rel), f"row {i} column {name}: spark {x!r} vs reference {y!r}\n{a}\n{b}"
