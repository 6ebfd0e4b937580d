"""Builders for small hand-made inputs."""

from __future__ import annotations

import datetime as dt

from loadlens import schemas

UTC = dt.timezone.utc


def ts(seconds: float, base: dt.datetime = dt.datetime(2021, 5, 24, 13, 26, 0, tzinfo=UTC)) -> dt.datetime:
    return base + dt.timedelta(microseconds=round(seconds * 1_000_000))


def samples_df(spark, rows):
    """rows: (build_id, lg_id, seconds, request, method, status, code, rt); the
    run is otherwise ('web', 'demo', 'load', build_id)."""
    data = [
        ("web", "demo", "load", b, lg, ts(t), name, method, status, code, rt)
        for b, lg, t, name, method, status, code, rt in rows
    ]
    return spark.createDataFrame(data, schemas.SAMPLES)


def users_df(spark, rows):
    """rows: (build_id, lg_id, seconds, active, user_count)."""
    data = [("web", "demo", "load", b, lg, ts(t), a, u) for b, lg, t, a, u in rows]
    return spark.createDataFrame(data, schemas.USER_SAMPLES)


def lines_df(spark, lines, build="b1", lg="lg1", file_name="f.jtl", start_id=1):
    data = [
        (start_id + i, "web", "demo", "load", build, lg, file_name, i + 1, line) for i, line in enumerate(lines)
    ]
    return spark.createDataFrame(data, schemas.JTL_LINES)


def summary_rows_df(spark, rows, build="b2"):
    """rows: (request_name, method, is_total, total, ko, throughput, pct95, extra dict)."""
    from pyspark.sql import types as T

    from loadlens.operators.summary import SUMMARY_COLUMNS

    longs = {"users", "duration", "total", "ok", "ko", "s1xx", "s2xx", "s3xx", "s4xx", "s5xx", "s_other", "min", "max",
             "pct50", "pct75", "pct90", "pct95", "pct99"}
    fields = []
    for c in SUMMARY_COLUMNS:
        kind = T.BooleanType() if c == "is_total" else T.LongType() if c in longs else T.DoubleType() if c in ("mean", "throughput") else T.StringType()
        fields.append(T.StructField(c, kind, True))
    out = []
    for name, method, is_total, total, ko, tp, p95, extra in rows:
        rec = dict.fromkeys(SUMMARY_COLUMNS)
        rec.update(simulation="web", env="demo", test_type="load", build_id=build, request_name=name, method=method,
                   is_total=is_total, total=total, ok=total - ko, ko=ko, throughput=tp, pct95=p95, users=1, duration=29)
        rec.update(extra or {})
        out.append(tuple(rec[c] for c in SUMMARY_COLUMNS))
    return spark.createDataFrame(out, T.StructType(fields))
