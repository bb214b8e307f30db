"""Session settings and the shared work folder of a run."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. AQE re-plans joins and coalesces shuffle partitions
# from runtime sizes; skew-join splitting handles hot labels on the join side.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.speculation": "false",
    # The jobs run unattended; no web UI is started unless asked for.
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "trackline", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Lineage is cut and intermediate tables are written only below this folder, so that
    they survive the loss of an executor.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example with SparkContext.setCheckpointDir) before running jobs that write tables"
            )
        # Local mode runs on one machine, so a fresh folder of its own is shared by all tasks.
        root = tempfile.mkdtemp(prefix="run-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


_RUN_IDS: dict[str, str] = {}


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below this application's own folder in the shared checkpoint folder."""
    app = spark.sparkContext.applicationId
    run = _RUN_IDS.setdefault(app, f"{app}-{uuid.uuid4().hex[:8]}")
    return "/".join([checkpoint_root(spark), "trackline", run, *parts])


def state_path(spark: SparkSession, *parts: str) -> str:
    """Where a job keeps what its next run continues from.

    Below the folder named by ``spark.trackline.stateDir``, which outlives the session; when
    that is unset, below this application's own folder, and the next session starts anew.
    """
    root = spark.conf.get("spark.trackline.stateDir", None)
    return "/".join([root.rstrip("/"), *parts]) if root else work_path(spark, *parts)
