"""Helpers that compare a Spark result with an independent DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import shutil

import duckdb
import numpy as np

TABLES = (
    "client_master account_master account_links security_master security_stub security_prices vendor_closes book_lots "
    "custodian_positions oms_lots fund_positions questions tier_answers"
).split()


def data_dir(name: str) -> str:
    """A data folder under TEST_DATA_DIR (which holds sf0.001, sf0.01, sf0.1 and odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def copy_tables(folder: str, target: str, without: str | None = None) -> None:
    """Copy the table files of ``folder`` to ``target``, a new folder, but for the table ``without``. The copies can be changed, whatever the
    modes of the originals."""
    os.makedirs(target)
    for name in os.listdir(folder):
        if name != f"{without}.parquet":
            shutil.copyfile(os.path.join(folder, name), os.path.join(target, name))


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(v):
    """A comparable, hashable form of a cell from either engine."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (decimal.Decimal, np.floating, float)):
        return float(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    return str(v)


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6e}") for x in row)


def close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def diff_multisets(spark_rows: list, duck_rows: list, limit: int = 5) -> list[str]:
    """Differences between two row multisets (empty when equal), with float tolerance."""
    left = sorted((tuple(norm(x) for x in r) for r in spark_rows), key=_key)
    right = sorted((tuple(norm(x) for x in r) for r in duck_rows), key=_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs duckdb {len(right)}")
    for a, b in zip(left, right):
        if not close(a, b):
            problems.append(f"spark {a} != duckdb {b}")
            if len(problems) >= limit:
                break
    return problems
