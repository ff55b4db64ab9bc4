"""Session helpers for the command-line jobs and the shared work folder."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

_PACKAGE = os.path.dirname(os.path.abspath(__file__))
_sent_to: set[str] = set()


def build_session(app: str = "runlife", master: str | None = None) -> SparkSession:
    """Session for running a job from the command line.

    Cluster settings come from ``spark-submit``; locally, AQE is on so shuffle
    partitions coalesce and skewed joins split at run time.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the cluster's shared checkpoint folder.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    jobs that keep state or cut lineage write there. Only a local-mode session
    without that setting gets a fresh temporary folder of its own; on a
    cluster the setting is required, since a machine-local folder would not be
    visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="runlife-ckpt-"))
        root = spark.sparkContext.getCheckpointDir()
    return os.path.join(root, *parts)


def ship(spark: SparkSession) -> None:
    """Send the package's source to the executors, once per application; it need not be installed there."""
    application = spark.sparkContext.applicationId
    if application not in _sent_to and os.path.isdir(_PACKAGE):
        folder = tempfile.mkdtemp(prefix="runlife-package-")
        root, name = os.path.split(_PACKAGE)
        spark.sparkContext.addPyFile(shutil.make_archive(os.path.join(folder, name), "zip", root, name))
        _sent_to.add(application)
