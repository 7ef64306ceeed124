"""Where jobs keep their outputs and checkpoints, and shipping the package to workers.

Jobs write under the shared folder that the session names in
``spark.checkpoint.dir``.  When that is unset, they use a folder inside the
session's table warehouse (``spark.sql.warehouse.dir``), which a cluster
keeps on shared storage too, and set the checkpoint folder there.
"""

from __future__ import annotations

import os
import shutil
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
WAREHOUSE_KEY = "spark.sql.warehouse.dir"
SHIPPED_KEY = "pricewatch.shipped"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder for job outputs; the checkpoint folder is set when unset."""
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_KEY, None) or context.getCheckpointDir()
    if not path:
        path = os.path.join(spark.conf.get(WAREHOUSE_KEY), "pricewatch-shared")
    if not context.getCheckpointDir():
        context.setCheckpointDir(os.path.join(path, "checkpoints"))
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "pricewatch", job, uuid.uuid4().hex)


def _local(path: str) -> str | None:
    if path.startswith("file:"):
        return path[len("file:"):]
    return None if "://" in path else path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers, once per session.

    Python workers run the streaming state functions; when the package is not
    installed on them, a zip of it is added with ``addPyFile``.  The zip is
    written to the shared folder when that is a local or mounted path; a
    cluster on remote storage ships the package with ``--py-files`` instead.
    """
    if spark.conf.get(SHIPPED_KEY, "false") == "true":
        return
    local = _local(shared_dir(spark))
    if local is None:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    target = os.path.join(local, "pricewatch-lib", uuid.uuid4().hex, "pricewatch")
    archive = shutil.make_archive(target, "zip", root_dir=os.path.dirname(package), base_dir=os.path.basename(package))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(SHIPPED_KEY, "true")
