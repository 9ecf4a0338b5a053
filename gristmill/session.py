"""Session settings and the shared work folder.

Jobs that must cut lineage or stage intermediate results write under the folder that the
cluster names in ``spark.checkpoint.dir``. That folder is shared by all executors, so a lost
executor never takes staged data with it.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

#: Settings every gristmill job relies on. Times are instants; reports render them in an
#: explicit zone, and the session zone is pinned so that rendering is reproducible.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "gristmill",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, from ``spark.checkpoint.dir``.

    The SparkContext's own setting wins when it was set with ``setCheckpointDir``. A session
    in local mode without either gets a fresh local folder; on a cluster it is an error.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and re.match(r"local(\[|$)", spark.sparkContext.master):
        # In local mode every executor runs in this process, so a local folder is shared.
        import tempfile
        configured = tempfile.mkdtemp(prefix="gristmill-checkpoints-")
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext._jsc.sc().getCheckpointDir().get()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never used path under the shared checkpoint folder for staged output."""
    return f"{checkpoint_dir(spark).rstrip('/')}/gristmill-{uuid.uuid4().hex}/{name}"


def has_checkpoint_dir(spark: SparkSession) -> bool:
    try:
        checkpoint_dir(spark)
        return True
    except RuntimeError:
        return False


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
