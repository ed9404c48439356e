"""Row-set comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("event_history", "landing_lines", "live_events", "product_vectors", "model_coeffs")


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in filter(lambda t: Path(tables_dir, f"{t}.parquet").exists(), TABLES):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _canon(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0.0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_canon(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_canon(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x, digits) for x in v)
    return v


def canon_rows(rows, digits: int = 12) -> Counter:
    return Counter(tuple(_canon(v, digits) for v in row) for row in rows)


def assert_same_rows(spark_df, tables_dir: str, sql: str, digits: int = 12) -> None:
    cols, expected = duck(tables_dir, sql)
    assert list(spark_df.columns) == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = canon_rows(spark_df.collect(), digits)
    want = canon_rows(expected, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
