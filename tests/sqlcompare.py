"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "report_lines",
    "report_files",
    "report_texts",
    "term_count_lines",
    "doc_freq_lines",
    "vocab_model",
    "topic_model_terms",
    "topic_mixtures",
    "term_totals",
)


def tables_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def compare(spark_df, sql: str, folder: str, digits: int = 9):
    """Return ``(ok, message)`` after comparing column names and normalised rows."""
    cols, expected = duckdb_rows(sql, folder)
    if list(spark_df.columns) != cols:
        return False, f"columns differ: spark {spark_df.columns} duckdb {cols}"
    got = normalise(spark_df.collect(), digits)
    want = normalise(expected, digits)
    if got == want:
        return True, f"{len(got)} rows"
    only_got = [r for r in got if r not in set(want)][:3]
    only_want = [r for r in want if r not in set(got)][:3]
    return False, f"rows differ: spark {len(got)} duckdb {len(want)}; spark-only {only_got}; duckdb-only {only_want}"
