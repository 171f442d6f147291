"""Session settings and the shared work folder.

Jobs that write tables (snapshots, quarantines, stream outputs) write them
under a folder every executor can reach.  That folder is taken from the
session's ``spark.checkpoint.dir``, the same place Spark keeps checkpoints, so
a cluster operator names one shared location for both.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that every job in the library relies on.  Adaptive execution
# coalesces small shuffles, turns joins to broadcasts once the real size of a
# side is known, and splits skewed join partitions (one user can hold a large
# share of all events).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoint files of datasets no longer referenced are removed by Spark.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "reelrank",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: writing job outputs to a folder local
    to one machine would lose them when that machine goes away.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all "
            "executors before running jobs that write tables")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{checkpoint_root(spark)}/reelrank/{job}/{uuid.uuid4().hex}"


def join_path(*parts: str) -> str:
    """Join path pieces with '/', keeping URI schemes such as file:// intact."""
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def _file_system(spark: SparkSession, path: str):
    """(file system, path) as Spark itself resolves ``path``: without a scheme, on the default file system."""
    jvm = spark.sparkContext._jvm
    resolved = jvm.org.apache.hadoop.fs.Path(path)
    return resolved.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), resolved


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    files, resolved = _file_system(spark, path)
    return bool(files.exists(resolved))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file."""
    files, resolved = _file_system(spark, path)
    return bool(files.exists(resolved)) and bool(files.getFileStatus(resolved).isFile())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, empty when it does not exist."""
    files, resolved = _file_system(spark, path)
    if not files.exists(resolved):
        return []
    return sorted(str(entry.getPath().getName()) for entry in files.listStatus(resolved))


def cut_lineage(df):
    """Materialize ``df`` in the shared checkpoint folder and drop its lineage.

    Used for inputs a job reads several times (parsed events): later stages
    read the stored copy instead of re-running the parse, and a lost executor
    costs a re-read rather than a recomputation from the raw log.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
