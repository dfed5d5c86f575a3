"""Starting the library on a Spark without any settings."""

import os
import subprocess
import sys

from platterflow import session

EXAMPLE = """
from platterflow.session import local_session, shared_dir, ship_package
spark = local_session(cores=1)
folder = shared_dir(spark)
assert folder == shared_dir(spark)
ship_package(spark)
assert spark.range(3).checkpoint().count() == 3
"""


def test_runs_without_a_checkpoint_folder_in_the_settings(tmp_path):
    environment = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.path.dirname(os.path.dirname(session.__file__))}
    done = subprocess.run([sys.executable, "-c", EXAMPLE], env=environment, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
