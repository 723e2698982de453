"""Session settings and the shared working folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_SETTING = "medweave.output.dir"


def build_session(master: str | None = None, app_name: str = "medweave") -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UI off, UTC)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session without one gets a fresh temporary folder; a cluster
    session without the setting is an error, since executors cannot share a
    machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        current = tempfile.mkdtemp(prefix="medweave-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """Where jobs write their tables: ``medweave.output.dir``, else under the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark)
    return f"{base}/medweave-output"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the output folder for one run's scratch tables."""
    return f"{output_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED_SETTING = "medweave.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Spark copies a file added with ``addPyFile`` from the driver to every
    executor. On a cluster that already installs the package this is
    harmless.
    """
    if spark.conf.get(_SHIPPED_SETTING, "false") == "true":
        return
    import os
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="medweave-pkg-"), "medweave.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("medweave", os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED_SETTING, "true")


def cut_lineage(df):
    """Reliable checkpoint to the shared checkpoint folder: cuts lineage, survives lost executors."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df, *columns: str):
    """The rows, spread over all cores by these columns.

    Spark puts a few megabytes of texts into one partition, and one core would
    then do all the rewriting of them.
    """
    spark = df.sparkSession
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    return df.repartition(partitions, *columns)
