"""Session settings the jobs rely on, and the shared folder for job output.

Every job reads times as UTC wall-clock values and decodes feed JSON with
"last key wins" semantics, so ``configure_session`` sets both before a plan is
built.  Jobs that store tables or streaming progress write below the folder named
by ``spark.checkpoint.dir``; on a cluster that must be a shared file system.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings every job needs for correct results.
REQUIRED_CONF = {
    # Incident texts and feed timestamps are UTC wall-clock times.
    "spark.sql.session.timeZone": "UTC",
    # A feed message that repeats a key is read by the key's last occurrence.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Folders that new_run_dir has named in this process.
_RUN_DIRS: set[str] = set()


def build_session(master: str | None = None, app_name: str = "beatline",
                  shuffle_partitions: int | None = None, extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and the required settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Checkpoints go with the results that need them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        **REQUIRED_CONF,
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure_session(spark)
    return spark


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir`` of the session.

    When the setting is absent and Spark runs in local mode (tests, a laptop) a
    fresh temporary folder is created and registered as the checkpoint folder.
    On a cluster an absent setting is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stored jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="beatline-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, below the shared root."""
    folder = f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
    _RUN_DIRS.add(folder)
    return folder


def remove_run_dir(spark: SparkSession, folder: str) -> None:
    """Delete a folder that ``new_run_dir`` made up in this process, with what was written
    below it; any other folder is an error."""
    _RUN_DIRS.remove(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
