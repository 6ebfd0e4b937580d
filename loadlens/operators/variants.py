"""Dissimilar values of very frequent error keys, found in rounds by many tasks.

The rule is sequential: a value stays unless an earlier one that stayed is similar. Each
round settles the next few values of a key in order, and then compares all later ones with
those that stayed, in parallel. What is left goes into the next round.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.similarity import KeptValues
from loadlens.session import materialize, ship_python_steps

SHARES = [2.0**-n for n in range(40)]  # of a key's rows, of which one is settled per round


def dissimilar_rows(rows: DataFrame, key: list[str], value: str, threshold: float, settle: int) -> DataFrame:
    """The rows whose ``value`` is unlike that of every earlier kept row of their ``key``.

    The number ``at`` gives the order. Up to about ``settle`` rows of a key are settled per
    round by one task; the others are spread over all tasks.
    """
    ship_python_steps()
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def unlike(group: list[str]):
        """Rows sorted by group and order; ``settled`` ones are only compared with."""

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            last, kept = None, KeptValues(threshold)
            for batch in batches:
                stays = []
                for place, text, settled in zip(zip(*(batch[c] for c in group)), batch[value], batch["settled"]):
                    if place != last:
                        last, kept = place, KeptValues(threshold)
                    new = settled or not kept.has_similar(text)
                    if settled or (new and "part" not in group):
                        kept.add(text)
                    stays.append(new and not settled)
                yield batch[stays]

        return run

    waiting, done = materialize(rows), []
    while not waiting.isEmpty():
        cuts = waiting.groupBy(*key).agg(F.percentile_approx("at", SHARES, 10_000).alias("cuts"), F.count("*").alias("n"))
        halvings = F.greatest(F.ceil(F.log2(F.col("n") / settle)), F.lit(0)).cast("int")
        placed = waiting.join(cuts.select(*key, F.get("cuts", halvings).alias("cut")), key).withColumn("settled", F.lit(False))
        head = placed.where(F.col("at") <= F.col("cut")).repartition(*key).sortWithinPartitions(*key, "at")
        kept = materialize(head.mapInPandas(unlike(key), head.schema))
        done.append(kept.select(*rows.columns))

        every = F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("part")
        compared = kept.withColumn("settled", F.lit(True)).select("*", every)
        later = placed.where(F.col("at") > F.col("cut")).withColumn("part", F.pmod(F.hash("at"), F.lit(tasks)))
        both = compared.unionByName(later).repartition(*key, "part").sortWithinPartitions(*key, "part", F.desc("settled"), "at")
        waiting = materialize(both.mapInPandas(unlike([*key, "part"]), both.schema).select(*rows.columns))
    return reduce(DataFrame.unionByName, done) if done else waiting


def frequent_variants(rows: DataFrame, key: list[str], threshold: float, settle: int) -> DataFrame:
    """``responses, params, messages`` per key, as one walk over its rows in log order gives
    them: a row adds its response, then its params, then its message, and stops at the first
    that is similar to a kept one."""
    in_order = rows.repartitionByRange(*key, "file_name", "line_no").sortWithinPartitions(*key, "file_name", "line_no")
    left = in_order.withColumn("at", F.monotonically_increasing_id())
    lists = []
    for value, name in (("response", "responses"), ("params", "params"), ("error_message", "messages")):
        left = dissimilar_rows(left, key, value, threshold, settle)
        values = F.transform(F.array_sort(F.collect_list(F.struct("at", F.col(value).alias("value")))), lambda v: v["value"])
        lists.append(left.groupBy(*key).agg(values.alias(name)))
    return reduce(lambda a, b: a.join(b, key), lists)
