"""Session settings the jobs rely on, and where jobs keep the tables they write.

Jobs write their outputs (state tables, quarantine, logs, channel stores, stream
checkpoints) below the folder the cluster names in ``spark.checkpoint.dir``, so that
executors lost mid-job leave a replayable, shared copy behind. Only a local session
without that setting gets a fresh private folder, as tests do.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_json_semantics(spark: SparkSession) -> None:
    """A repeated key in a JSON object keeps its last value, as standard parsers do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session with the setting unset gets a new private folder, which is then
    recorded as its checkpoint folder. A cluster session must name one.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="gazette-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one invocation of a job, below the shared root."""
    return f"{shared_root(spark)}/gazette/{job}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, replacing any earlier one."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file; fails if it exists."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, jpath = _fs(spark, path)
    source = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none when the folder is missing."""
    fs, jpath = _fs(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(jpath)] if fs.exists(jpath) else []


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per Spark application.

    Jobs that run Python on executors (Pandas state functions, the HTTP landing) call
    this first; it zips the package on the driver and adds it with ``addPyFile``, which
    Spark distributes to every executor.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="gazette-py-"), "gazette.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
