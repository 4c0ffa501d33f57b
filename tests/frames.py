"""Comparison of Spark results with reference results as multisets of rows."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter
from decimal import Decimal

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0.0:
            return 0.0
        # Compare to ``digits`` decimals, but never finer than 11 significant digits, so
        # summation-order noise in large values does not count as a difference.
        magnitude = math.floor(math.log10(abs(v)))
        return round(v, min(digits, 10 - magnitude))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return int(v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(records, columns, digits: int) -> Counter:
    return Counter(tuple(_norm(r[c], digits) for c in columns) for r in records)


def spark_rows(df, digits: int = 6) -> Counter:
    cols = df.columns
    return rows_of([r.asDict() for r in df.collect()], cols, digits)


def duck_rows(con, sql: str, columns, digits: int = 6) -> Counter:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    recs = [dict(zip(names, row)) for row in res.fetchall()]
    return rows_of(recs, columns, digits)


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only in spark ({sum((a - b).values())}): {only_a}\nonly in reference ({sum((b - a).values())}): {only_b}"


def register_views(con, data_dir: str, names) -> None:
    for n in names:
        con.execute(f"CREATE OR REPLACE VIEW {n} AS SELECT * FROM read_parquet('{data_dir}/{n}.parquet')")
