"""Executors need no copy of the package: all that tasks run is sent with them."""

import os
import subprocess
import sys

import reelhouse

SCRIPT = """
import os, sys, tempfile
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from reelhouse.llm import jobs
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
         .config("spark.checkpoint.dir", tempfile.mkdtemp(dir=sys.argv[3])).getOrCreate())
for job in (jobs.toxicity_scores, jobs.quality_scores, jobs.benchmark_hits, jobs.languages, jobs.near_duplicate_groups, jobs.source_mix, jobs.page_texts,
            jobs.repeated_passages, jobs.page_archives, jobs.benchmark_like_sample, jobs.document_tokens, jobs.filter_orders):
    job(spark, sys.argv[2]).write.format("noop").mode("overwrite").save()
    print("ran", job.__name__)
"""


def test_jobs_run_where_the_package_is_not_installed(small_dir, scratch):
    package = os.path.dirname(os.path.dirname(reelhouse.__file__))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH" and not k.startswith(("SPARK_", "PYSPARK_"))}
    done = subprocess.run([sys.executable, "-c", SCRIPT, package, small_dir, scratch], cwd=scratch, env=env, capture_output=True, text=True)
    assert done.stdout.count("ran ") == 12, done.stderr[-3000:]
