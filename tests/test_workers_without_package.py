"""Python workers need not have the package installed: the functions they run (maker
folding, enrichment calls) are shipped by value. Checked in a fresh process started
outside the repository, with the package only on the driver's path."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from datetime import datetime
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false").getOrCreate())
from tidemark.functions.text import fold_name_udf
from tidemark.operators.enrich import enrich_rows
df = spark.createDataFrame([(" Caldra\\u00a0 EV",), ("caldra ev",)], "m string")
print("FOLD", sorted(r[0] for r in df.select(fold_name_udf(df.m)).collect()))
prompts = spark.createDataFrame([(1, "p1"), (2, "p2")], "core_feature_id long, prompt string")
def provider():
    def call(row, timeout_s, options):
        return [{{"type": "text", "text": "made-up answer " + row["prompt"]}}]
    return call
print("CALLS", sorted(r.content[0]["text"] for r in enrich_rows(prompts, provider, datetime(2026, 1, 1), 1).collect()))
"""


def test_worker_side_functions_ship_by_value():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", SCRIPT.format(repo=REPO)], cwd=folder, env=env,
                         capture_output=True, text=True, timeout=600)
    assert "FOLD ['caldra ev', 'caldra ev']" in out.stdout, out.stderr[-2000:]
    assert "CALLS ['made-up answer p1', 'made-up answer p2']" in out.stdout, out.stderr[-2000:]
