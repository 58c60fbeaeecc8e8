"""The folder for intermediate results, which all executors and the driver share."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, from spark.checkpoint.dir unless one is set already.

    A local session without one gets a new scratch folder. On a cluster that would put each
    machine's part on its own disk, so there a missing folder is an error.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder
