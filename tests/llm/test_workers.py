"""Workers need no install of the package: its code travels with the tasks."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from pathlib import Path

SCRIPT = """
import os, sys
os.environ.pop("PYTHONPATH", None)
sys.path.append(sys.argv[1])
from loadlens.llm import jobs
from loadlens.session import build_session
spark = build_session("local[2]", **{"spark.sql.shuffle.partitions": "2"})
names = "toxicity_scores quality_scores benchmark_contamination earlier_passages token_alignment spelling_variants page_texts exact_duplicates near_duplicates"
for name in names.split():
    assert getattr(jobs, name)(spark, sys.argv[2]).count() > 0, name
print("all ran")
"""


def test_workers_without_the_package(tiny_dir):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    root = str(Path(__file__).parents[2])
    done = subprocess.run([sys.executable, "-c", SCRIPT, root, tiny_dir], cwd=tempfile.mkdtemp(), env=env, capture_output=True, text=True)
    assert "all ran" in done.stdout, done.stderr[-3000:]
