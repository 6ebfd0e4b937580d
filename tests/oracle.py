"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLE_NAMES = [
    "samples", "user_samples", "jtl_lines", "error_lines", "summaries", "baselines",
    "sla_rules", "gates", "channels", "filed_issues",
]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def canon(rows, cols):
    out = [tuple(_norm(r[c]) if isinstance(r, dict) else _norm(r[i]) for i, c in enumerate(cols)) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, folder: str, sql: str, columns: list[str] | None = None) -> int:
    dcols, drows = duck_rows(folder, sql)
    cols = columns or dcols
    srows = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    idx = [dcols.index(c) for c in cols]
    drows = [tuple(r[i] for i in idx) for r in drows]
    left, right = canon(srows, cols), canon(drows, cols)
    if left != right:
        extra = [r for r in left if r not in right][:5]
        missing = [r for r in right if r not in left][:5]
        raise AssertionError(
            f"{len(left)} spark rows vs {len(right)} oracle rows\nonly in spark: {extra}\nonly in oracle: {missing}"
        )
    return len(left)
