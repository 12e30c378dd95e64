"""Session helpers: a sensible local session and the shared work folder.

Jobs that write tables, checkpoints or streaming state put them under the
folder the cluster names in ``spark.checkpoint.dir``. On a cluster that folder
must be shared storage, so it is read from the session and never invented.
Only a local session with no such setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "clickindex") -> SparkSession:
    """Build (or return) a local session configured the way the jobs expect."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    The value comes from ``spark.checkpoint.dir`` (or a checkpoint folder set on
    the context). A local session without one gets a fresh temporary folder,
    which is then registered as its checkpoint folder; a cluster session
    without one is an error, since a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="clickindex-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, written once under the checkpoint root and read back from there."""
    folder = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def send_little_text(spark: SparkSession, most: int = 8 << 20) -> None:
    """Have Spark send at most ``most`` bytes to Python at once, for the rest of the session.

    Its own limit fits narrow rows: with long texts each task would hold many
    times 64 MB on both sides. A smaller limit that is already set stays.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    now = spark.conf.get(name).lower()
    if not now.removesuffix("b").isdigit() or int(now.removesuffix("b")) > most:
        spark.conf.set(name, most)
