"""Comparison helpers: DuckDB over the test tables and row-multiset equality."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("training_rows", "scoring_rows", "training_csv_lines", "scoring_csv_lines",
          "domain_scores", "holdout_pairs")


def data_dir(scale: str) -> str:
    """A data set folder: sf0.001, sf0.01 or sf0.1 under TEST_DATA_DIR, or a
    sibling folder of them (such as the small copy with odd rows)."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.exists(folder):
        folder = os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), scale)
    return folder


def duck(folder: str, sql: str) -> pd.DataFrame:
    """Run DuckDB SQL over the tables of ``folder`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    # fetchall keeps NULL (None) apart from NaN, which a pandas float column would merge.
    return pd.DataFrame(cur.fetchall(), columns=names, dtype=object)


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", pd.Timestamp(v))
    try:
        if pd.isna(v):
            return ("null",)
    except (TypeError, ValueError):
        pass
    return ("val", v)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a[0] == "num" and b[0] == "num":
        x, y = float(a[1]), float(b[1])
        if math.isinf(x) or math.isinf(y):
            return x == y
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_)
    if a[0] == "list" and b[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_) for x, y in zip(a[1], b[1]))
    if a[0] == "num" and b[0] == "val" or a[0] == "val" and b[0] == "num":
        return _close(("num", float(a[1])), ("num", float(b[1])), rel, abs_)
    return a == b


def _sort_key(row):
    return tuple(repr(x) for x in row)


def rows_of(df) -> list[tuple]:
    """Normalized rows of a Spark or pandas frame."""
    if hasattr(df, "toPandas"):
        cols = df.columns
        data = [tuple(r[c] for c in cols) for r in df.collect()]
    else:
        data = [tuple(r) for r in df.itertuples(index=False, name=None)]
    return [tuple(_norm(v) for v in r) for r in data]


def assert_same_rows(actual, expected, rel=1e-9, abs_=1e-9) -> None:
    """Equal as multisets of rows (floats compared with a tolerance)."""
    a = sorted(rows_of(actual), key=_sort_key)
    e = sorted(rows_of(expected), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if all(_close(x, y, rel, abs_) for ra, re in zip(a, e) for x, y in zip(ra, re)):
        return
    # Float rounding can reorder rows under the text sort; match row by row.
    pending = list(e)
    for ra in a:
        for i, re in enumerate(pending):
            if len(ra) == len(re) and all(_close(x, y, rel, abs_) for x, y in zip(ra, re)):
                del pending[i]
                break
        else:
            raise AssertionError(f"unexpected row {ra}")
