"""Jobs in a session that names no checkpoint folder."""

import os
import subprocess
import sys

SCRIPT = """
import sys
from ablift.plans import jobs
from ablift.session import build_session

spark = build_session("local[2]", shuffle_partitions=2)
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert jobs.user_metrics(spark, sys.argv[1]).count() > 0
"""


def test_local_session_without_checkpoint_folder(data_dir, tmp_path):
    """An empty configuration folder keeps a machine's own defaults out."""
    env = dict(os.environ, SPARK_CONF_DIR=str(tmp_path), PYTHONPATH=os.getcwd())
    subprocess.run([sys.executable, "-c", SCRIPT, f"{data_dir}/sf0.001"], env=env, check=True, timeout=300)
