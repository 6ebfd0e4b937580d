"""Plan shape: the sample aggregations stay in the JVM, read only the columns
they need, and never build a cartesian product."""

from __future__ import annotations

from loadlens.operators import summary
from loadlens.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_plan_is_jvm_only(spark, tiny_dir):
    df = summary.summarise_runs(read_table(spark, tiny_dir, "samples"), read_table(spark, tiny_dir, "user_samples"))
    plan = _plan(df)
    assert "Python" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # the raw-sample scan reads only the columns the summary uses
    assert "lg_id" not in plan.split("FileScan parquet")[1].split("ReadSchema")[1].split("\n")[0]
