"""Spark session settings and the shared work folder for written tables.

Jobs that write intermediate or published tables place them under the folder
the cluster names in ``spark.checkpoint.dir``: a shared file system that every
executor can reach and that survives the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around: adaptive execution re-plans joins and
# shuffle sizes at run time and splits skewed join partitions; dates and load
# times are read in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "medgraph",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    When none is configured, a local session gets a fresh temporary folder; a
    cluster session must name a shared folder in ``spark.checkpoint.dir``.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            spark.sparkContext.setCheckpointDir(current)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for written tables")
        current = tempfile.mkdtemp(prefix="medgraph-checkpoint-")
        spark.sparkContext.setCheckpointDir(current)
    return current


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/medgraph-work/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its Hadoop file system (any scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def first_byte(spark: SparkSession, uri: str) -> int:
    """The first byte of a file given by its URI, or -1 when it is empty."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    stream = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hpath)
    try:
        return stream.read()
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str, replace: bool = False) -> None:
    """Give a file or folder another name in one step; a taken name is an error unless a file is replaced."""
    jvm = spark.sparkContext._jvm
    paths = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    how = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    how[0] = getattr(jvm.org.apache.hadoop.fs.Options.Rename, "OVERWRITE" if replace else "NONE")
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        paths[1].getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri(),
        spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(*paths, how)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder; empty when it is absent."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


__all__ = [
    "RECOMMENDED_CONF",
    "build_session",
    "checkpoint_root",
    "first_byte",
    "list_names",
    "path_exists",
    "rename",
    "work_dir",
]
