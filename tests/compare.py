"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import os

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return int((v - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    if isinstance(v, decimal.Decimal):
        return format(v.quantize(decimal.Decimal("0.01")), "f")
    if hasattr(v, "asDict"):
        return json.dumps({k: _norm(x) for k, x in v.asDict().items()}, sort_keys=True,
                          default=str)
    if isinstance(v, dict):
        return json.dumps({k: v[k] for k in sorted(v)}, ensure_ascii=False)
    if isinstance(v, (list, tuple)) and v and isinstance(v[0], tuple) and len(v[0]) == 2:
        return json.dumps(dict(sorted(v)), ensure_ascii=False)
    if isinstance(v, (list, tuple)):
        return json.dumps([_norm(x) for x in v], ensure_ascii=False, default=str)
    return v


def duck_rows(sql: str, tables_dir: str, json_cols=()) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    return cols, [tuple(_jnorm(_norm(v), c in json_cols) for v, c in zip(r, cols)) for r in rows]


def _jnorm(v, is_json):
    if is_json and v is not None:
        return json.dumps(json.loads(v), sort_keys=True, ensure_ascii=False)
    return v


def spark_rows(df, json_cols=()) -> list[tuple]:
    cols = df.columns
    return cols, [tuple(_jnorm(_norm(v), c in json_cols) for v, c in zip(r, cols))
                  for r in df.collect()]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(df, sql: str, tables_dir: str, json_cols=()) -> int:
    """Assert equal multisets of rows (columns matched by name)."""
    s_cols, s_rows = spark_rows(df, json_cols)
    d_cols, d_rows = duck_rows(sql, tables_dir, json_cols)
    assert sorted(s_cols) == sorted(d_cols), (s_cols, d_cols)
    order = [d_cols.index(c) for c in s_cols]
    d_rows = [tuple(r[i] for i in order) for r in d_rows]
    s_sorted, d_sorted = sorted(s_rows, key=_key), sorted(d_rows, key=_key)
    if s_sorted != d_sorted:
        s_set, d_set = set(s_sorted), set(d_sorted)
        only_s = [r for r in s_sorted if r not in d_set][:5]
        only_d = [r for r in d_sorted if r not in s_set][:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows\n"
            f"only in spark: {only_s}\nonly in duckdb: {only_d}")
    return len(s_rows)
