import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
from shoplake.functions.text import fold
rows = spark.createDataFrame([("José@X",), ("JOSE@x",)], "e string").select(fold("e").alias("k")).distinct().collect()
print("FOLDED", [r.k for r in rows])
"""


def test_executors_fold_without_importing_the_package():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run(
        [sys.executable, "-c", SCRIPT.format(repo=repo)],
        cwd=tempfile.mkdtemp(prefix="run-"),
        env=env,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert "FOLDED ['jose@x']" in out.stdout, out.stderr[-2000:]
