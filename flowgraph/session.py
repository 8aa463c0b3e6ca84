"""Session settings and the shared output location.

Jobs write their tables below one root folder.  On a cluster this is the
shared folder named by ``spark.checkpoint.dir`` (or an explicit
``flowgraph.output.dir``); it is read from the session and never invented
here, so every executor sees the same files.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

OUTPUT_CONF = "flowgraph.output.dir"

# Settings the jobs are designed for: adaptive execution re-plans joins to
# broadcast only after measuring the real size of a side, splits skewed join
# partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "flowgraph", **conf: str) -> SparkSession:
    """A session with the recommended settings plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, for checkpoints and job outputs.

    This is the folder set with ``setCheckpointDir``, else the one in
    ``spark.checkpoint.dir``.  A session that runs in one process may have
    neither; it gets a new temporary folder.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = context._jsc.sc().getCheckpointDir()
    # Below the configured folder Spark makes a new one for each session; outputs outlive sessions.
    if configured and (current.isEmpty() or configured.rstrip("/").split(":")[-1] in current.get()):
        return configured
    if current.isEmpty():
        if not re.match(r"local(\[|$)", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return context._jsc.sc().getCheckpointDir().get()


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``flowgraph.output.dir``, else below the shared folder."""
    explicit = spark.conf.get(OUTPUT_CONF, None)
    return explicit.rstrip("/") if explicit else os.path.join(shared_folder(spark).rstrip("/"), "flowgraph")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`output_root`."""
    return os.path.join(output_root(spark), *parts)


def job_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Output folder of a job over the tables in ``data_dir``.

    Outputs of different input folders never mix: each input folder gets its
    own sub-folder, named after it plus a short digest of its full path.
    """
    name = os.path.basename(os.path.normpath(data_dir)) or "data"
    digest = hashlib.md5(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:10]
    return output_path(spark, f"{name}-{digest}", *parts)
