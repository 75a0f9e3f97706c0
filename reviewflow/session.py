"""Session helpers: a local session for command-line runs and shared work folders.

Jobs that must cut lineage or keep state write to the shared folder the
cluster names in ``spark.checkpoint.dir``.  That setting is read from the
session; only a local session (as in tests and single-machine runs) gets a
fresh folder of its own when none is set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", app: str = "reviewflow", **conf) -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE, UTC, no UI."""
    b = (SparkSession.builder.master(f"local[{cores}]").appName(app)
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext.

    Uses ``spark.checkpoint.dir`` when the cluster sets it.  On a local master
    with nothing set, a fresh folder is created and registered with the
    SparkContext, so later calls agree.  On a cluster with nothing set this is an error: a
    machine-local folder would not survive the loss of an executor.
    """
    conf = spark.sparkContext.getConf()
    root = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current
        elif _is_local(spark):
            root = tempfile.mkdtemp(prefix="reviewflow-ckpt-")
        else:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/reviewflow/{job}/{uuid.uuid4().hex}"
