"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "employees", "staffing_changes", "schedule_report", "agent_states", "roster_weeks", "roster_requests",
    "ot_register", "payroll_sheet", "contacts", "survey_responses", "interval_plan", "kpi_settings",
)


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    """Comparable form: numbers as floats to 6 places, dates as midnight datetimes, missing as None."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def _coarse(t):
    return _key(tuple(round(x, 3) if isinstance(x, float) else x for x in t))


def _close(a: list[tuple], b: list[tuple], rel: float = 1e-5) -> bool:
    """Rows paired in a coarse order agree, floats within a relative tolerance."""
    for x, y in zip(sorted(a, key=_coarse), sorted(b, key=_coarse)):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > rel * max(1.0, abs(u), abs(v)):
                    return False
            elif u != v:
                return False
    return True


def compare(spark_df, expected: pd.DataFrame) -> tuple[bool, str]:
    """True when both hold the same multiset of rows (floats to 6 places); else a short diff."""
    cols = spark_df.columns
    got = spark_df.toPandas()
    missing = [c for c in cols if c not in expected.columns]
    if missing:
        return False, f"reference lacks columns {missing}"
    a = sorted(rows_of(got, cols), key=_key)
    b = sorted(rows_of(expected, cols), key=_key)
    if a == b:
        return True, f"{len(a)} rows equal"
    if len(a) == len(b) and _close(a, b):
        return True, f"{len(a)} rows equal within tolerance"
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:3]
    only_b = [r for r in b if r not in sa][:3]
    return False, f"spark {len(a)} rows, sql {len(b)} rows; only spark {only_a}; only sql {only_b}"
