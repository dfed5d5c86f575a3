"""Spark session and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like the cluster jobs expect (AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("platterflow")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage cuts and job outputs that have no caller-given path live under
    it.  On a local master with no setting, a fresh local folder is used and
    registered, which is only acceptable because everything is one machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="platterflow-"))
        base = spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/platterflow/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED_FLAG = "platterflow.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers that run pandas functions.

    Clusters normally ship it with ``--py-files`` or an installed wheel; when
    the shared folder is local (a local master), the package is zipped there
    once per session and added with ``addPyFile``.
    """
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(shared_dir(spark))
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if system.getUri().getScheme() != "file":
        spark.conf.set(_SHIPPED_FLAG, "true")
        return
    base = system.makeQualified(folder).toUri().getPath()
    import os
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    target_dir = os.path.join(base, "platterflow", f"code-{uuid.uuid4().hex[:12]}")
    os.makedirs(target_dir, exist_ok=True)
    archive = os.path.join(target_dir, "platterflow.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_FLAG, "true")
