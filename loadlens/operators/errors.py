"""Error grouping: per-generator groups, dissimilar variants, merging across
generators, import of pre-counted rows, report names and fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadlens import RUN
from loadlens.session import materialize, ship_python_steps
from loadlens.functions.similarity import KeptValues, VariantWalk
from loadlens.functions.text import decode_entities, py_list_text, py_strip, sha256_hex
from loadlens.operators.variants import frequent_variants

GROUP_KEY = RUN + ["lg_id", "error_key"]
DETAILS = ["request_name", "method", "headers", "response_code", "url"]
MERGED_COLUMNS = RUN + ["error_key", *DETAILS, "error_count", "responses", "params", "messages"]
SIMILARITY_THRESHOLD = 0.7
UNDEFINED = "undefined"
MAX_WALK = 5_000  # rows of an error key that one task walks through
SETTLE = 1_000  # rows of a more frequent key settled in one round


def error_groups(parsed: DataFrame) -> DataFrame:
    """Per run, generator and error key: the number of rows and the request
    details of the first row in log order (file name, then line number)."""
    first = F.min(F.struct("file_name", "line_no", *DETAILS))
    return parsed.groupBy(*GROUP_KEY).agg(F.count(F.lit(1)).alias("error_count"), first.alias("first")).select(
        *GROUP_KEY, *[F.col(f"first.{c}").alias(c) for c in DETAILS], "error_count"
    )


def _variant_batches(threshold: float):
    """Walk rows sorted by key and log order, one key after another, feeding
    each row to the key's walk as it arrives (no key's rows are buffered)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, walk = None, None
        out: list[tuple] = []
        columns = GROUP_KEY + ["responses", "params", "messages"]
        for pdf in batches:
            for rec in pdf.itertuples(index=False):
                k = tuple(getattr(rec, c) for c in GROUP_KEY)
                if k != key:
                    if walk is not None:
                        out.append((*key, *walk.result()))
                    key, walk = k, VariantWalk(threshold)
                walk.add((rec.response, rec.params, rec.error_message))
            if out:
                yield pd.DataFrame(out, columns=columns)
                out = []
        if walk is not None:
            yield pd.DataFrame([(*key, *walk.result())], columns=columns)

    return run


def first_generator_rows(parsed: DataFrame) -> DataFrame:
    """The rows of each run's error keys that its smallest ``lg_id`` logged: the only ones
    whose variants a merged group keeps."""
    first = parsed.groupBy(*RUN, "error_key").agg(F.min("lg_id").alias("lg_id"))
    return parsed.join(first, GROUP_KEY, "left_semi")


def _unlike_first(threshold: float):
    """Keep a key's first row, and the rows whose response is not similar to its response."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            keep = []
            for response, first, is_first in zip(pdf["response"], pdf["first_response"], pdf["is_first"]):
                if not is_first:
                    kept = KeptValues(threshold)
                    kept.add(first)
                    is_first = not kept.has_similar(response)
                keep.append(bool(is_first))
            yield pdf[keep].drop(columns=["first_response", "is_first"])

    return run


def error_variants(
    parsed: DataFrame, threshold: float = SIMILARITY_THRESHOLD, max_walk: int = MAX_WALK, settle: int = SETTLE
) -> DataFrame:
    """The dissimilar responses, parameters and messages of each error key, in
    log order (see ``loadlens.functions.similarity.VariantWalk``).

    A response seen before always stops its row at the first step, so only the
    first row of each (key, response) can add anything. Nor can a row whose
    response is similar to the key's first one. Both are dropped in parallel,
    before the ordered pass, which sees few rows of even a very frequent key. These
    stream through one Python worker in log order; only the kept values are
    held in memory, never the key's whole row set. Keys with more than ``max_walk`` rows left
    are spread over all tasks instead (``loadlens.operators.variants``).
    """
    firsts = parsed.groupBy(*GROUP_KEY, "response").agg(
        F.min(F.struct("file_name", "line_no", "params", "error_message")).alias("f")
    ).select(*GROUP_KEY, "response", "f.file_name", "f.line_no", "f.params", "f.error_message")
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in GROUP_KEY]
        + [T.StructField(c, T.ArrayType(T.StringType())) for c in ("responses", "params", "messages")]
    )
    ship_python_steps()
    start = firsts.groupBy(*GROUP_KEY).agg(F.min(F.struct("file_name", "line_no", "response")).alias("start"))
    at_start = (F.col("file_name") == F.col("start.file_name")) & (F.col("line_no") == F.col("start.line_no"))
    compared = firsts.join(start, GROUP_KEY).select(
        *firsts.columns, F.col("start.response").alias("first_response"), at_start.alias("is_first")
    )
    spread = compared.repartition(_tasks(parsed), *GROUP_KEY, "response")
    distinct = materialize(spread.mapInPandas(_unlike_first(threshold), firsts.schema))
    frequent = materialize(distinct.groupBy(*GROUP_KEY).count().where(F.col("count") > max_walk).select(*GROUP_KEY))
    if not frequent.isEmpty():
        rare = distinct.join(frequent, GROUP_KEY, "left_anti")
        spread = frequent_variants(distinct.join(frequent, GROUP_KEY, "left_semi"), GROUP_KEY, threshold, settle)
        return _walked(rare, schema, threshold).unionByName(spread)
    return _walked(distinct, schema, threshold)


def _tasks(rows: DataFrame) -> int:
    """Comparing texts takes long for few bytes, by which Spark would choose very few tasks."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _walked(rows: DataFrame, schema: T.StructType, threshold: float) -> DataFrame:
    """The variants of keys that one task each can walk through."""
    return (
        rows.repartition(_tasks(rows), *GROUP_KEY)
        .sortWithinPartitions(*GROUP_KEY, "file_name", "line_no")
        .select(*GROUP_KEY, "response", "params", "error_message")
        .mapInPandas(_variant_batches(threshold), schema)
    )


def merge_generator_errors(groups: DataFrame, variants: DataFrame) -> DataFrame:
    """One group per run and error key: counts add up over generators; every
    other column, the variant lists included, comes from the generator with
    the smallest ``lg_id`` (lists are not merged)."""
    joined = groups.join(variants, GROUP_KEY, "left")
    first = F.min_by(F.struct(*DETAILS, "responses", "params", "messages"), F.col("lg_id"))
    return (
        joined.groupBy(*RUN, "error_key")
        .agg(F.sum("error_count").alias("error_count"), first.alias("first"))
        .select(
            *RUN, "error_key", *[F.col(f"first.{c}").alias(c) for c in DETAILS],
            F.col("error_count").cast("long").alias("error_count"),
            *[F.col(f"first.{c}").alias(c) for c in ("responses", "params", "messages")],
        )
    )


def merge_error_groups(groups: DataFrame, order: str = "source", keys: tuple[str, ...] = ()) -> DataFrame:
    """Merge error groups read from several generators (see
    ``loadlens.sources.lines.read_error_groups``): counts add up, every other
    field comes from the first group in ``order``; lists are not merged. ``keys`` are
    columns that keep groups apart besides the error key; ``generators`` counts the groups."""
    first = F.min_by(F.struct(*DETAILS, "responses", "params", "messages"), F.col(order))
    merged = groups.groupBy(*keys, "error_key").agg(
        F.sum("error_count").alias("error_count"), first.alias("first"), F.count(F.lit(1)).alias("generators")
    )
    return merged.select(
        *keys, "error_key", "generators", *[F.col(f"first.{c}").alias(c) for c in DETAILS],
        F.col("error_count").cast("long").alias("error_count"),
        *[F.col(f"first.{c}").alias(c) for c in ("responses", "params", "messages")],
    )


def import_counted_errors(counted: DataFrame) -> DataFrame:
    """Error groups from pre-counted platform rows: per run and error key the
    row listed last wins, its count is the group's count, and its response, params
    and message become one-element lists."""
    last = F.max_by(
        F.struct(*DETAILS, "error_count", "response_body", "request_params", "error_message"), F.col("entry_id")
    )
    return counted.groupBy(*RUN, "error_key").agg(last.alias("last")).select(
        *RUN, "error_key", *[F.col(f"last.{c}").alias(c) for c in DETAILS],
        F.col("last.error_count").cast("long").alias("error_count"),
        F.array(F.col("last.response_body")).alias("responses"),
        F.array(F.col("last.request_params")).alias("params"),
        F.array(F.col("last.error_message")).alias("messages"),
    )


def error_fingerprint(simulation, url, messages, request_name):
    """SHA-256 of ``<simulation>_<url>_<messages as a Python list>_<request>``
    with surrounding whitespace removed; the build is not part of it, so every
    build of a test shares the hash."""
    text = F.concat(simulation, F.lit("_"), url, F.lit("_"), py_list_text(messages), F.lit("_"), request_name)
    return sha256_hex(py_strip(text))


def error_fingerprints(merged: DataFrame) -> DataFrame:
    return merged.select(
        *RUN, "error_key",
        error_fingerprint(F.col("simulation"), F.col("url"), F.col("messages"), F.col("request_name")).alias("issue_hash"),
    )


def error_item_names(merged: DataFrame) -> DataFrame:
    """Report names of a merged group: ``name method code`` (or the name alone
    when a part is ``undefined``), a short ``method_name_code`` id and the
    numbered, decoded response log."""
    method, code, name = F.col("method"), F.col("response_code"), F.col("request_name")
    item_name = F.when((method != UNDEFINED) & (code != UNDEFINED), F.concat_ws(" ", name, method, code)).otherwise(name)
    error_id = F.concat(
        F.when(method == UNDEFINED, name).otherwise(F.concat(method, F.lit("_"), name)),
        F.when(code == UNDEFINED, F.lit("")).otherwise(F.concat(F.lit("_"), code)),
    )
    responses = F.col("responses")
    numbered = F.array_join(
        F.transform(
            responses,
            lambda r, i: F.concat(F.lit("Response "), (i + 1).cast("string"), F.lit(": "), r, F.lit(";;\n")),
        ),
        "",
    )
    log = (
        F.when(F.size(responses) >= 2, numbered)
        .when((F.size(responses) == 1) & ~responses[0].contains(UNDEFINED), F.concat(F.lit("Response: "), responses[0]))
    )
    return merged.select(
        *RUN, "error_key", item_name.alias("item_name"), error_id.alias("error_id"),
        decode_entities(log).alias("response_log"),
    )


def decoded_error_text(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "line_id", *RUN,
        decode_entities(F.col("error_message")).alias("message_decoded"),
        decode_entities(F.col("response")).alias("response_decoded"),
    )
