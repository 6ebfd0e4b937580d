"""Raw-file readers: exact line numbers across splits and per-generator JSON."""

from __future__ import annotations

import json
import os
import tempfile

from loadlens.operators import errors
from loadlens.sources import lines as line_source


def test_line_numbers_are_exact_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    expected = {}
    for f, n in (("a.jtl", 5000), ("b.jtl", 3), ("c.jtl", 1)):
        content = [f"{f}-{i}," + "x" * 50 for i in range(1, n + 1)]
        with open(os.path.join(folder, f), "w") as fh:
            fh.write("\n".join(content) + "\n")
        expected.update({(f, i): line for i, line in enumerate(content, start=1)})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = line_source.read_lines(spark, folder)
        got = {(os.path.basename(r.file_name), r.line_no): r.line for r in df.collect()}
        assert df.rdd.getNumPartitions() > 3
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == expected
    assert df.select("line_id").distinct().count() == len(expected)


def test_error_group_files_merge(spark):
    folder = tempfile.mkdtemp(prefix="groups-")
    # Made-up error groups of two generators.
    group = {"Request name": "Step5", "Method": "GET", "Request headers": "h", "Response code": "200",
             "Request URL": "u", "Error_message": ["m"], "Request_params": ["[]"], "Response": ["r"], "Error count": 2}
    for name, resp in (("lg1.json", "r1"), ("lg2.json", "r2")):
        with open(os.path.join(folder, name), "w") as fh:
            json.dump({"Step5_GET_200": {**group, "Response": [resp]}}, fh)
    merged = errors.merge_error_groups(line_source.read_error_groups(spark, folder)).collect()
    assert len(merged) == 1 and merged[0].error_count == 4 and list(merged[0].responses) == ["r1"]


def test_raw_result_file_gives_the_table_figures(spark):
    from loadlens.operators import result_files
    from loadlens.sources import result_files as jtl
    from tests.test_golden import golden_jtl_lines

    folder = tempfile.mkdtemp(prefix="jtl-")
    with open(os.path.join(folder, "jmeter.jtl"), "w") as fh:
        fh.write("\n".join(golden_jtl_lines()) + "\n")
    lines = line_source.tag_lines(line_source.read_lines(spark, folder), "web", "demo", "load", "b1", "lg1")
    parsed = jtl.parse_result_lines(lines)
    assert parsed.count() == 20
    totals = result_files.jtl_totals(result_files.jtl_summary(parsed), result_files.jtl_duration(parsed)).first()
    assert (totals.duration, totals.throughput, totals.error_rate) == (29, 0.62, 10.0)
