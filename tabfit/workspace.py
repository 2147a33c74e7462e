"""Where jobs keep what they write: fitted models, result tables, stream state.

Everything lives under one shared root, taken from the session's
``spark.checkpoint.dir`` so that every executor of a cluster sees the same
files.  Only a local-mode session without that setting gets a fresh
temporary root, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import hashlib
import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

_CHECKPOINT_CONF = "spark.checkpoint.dir"
# The folder chosen for a local session without a checkpoint setting, kept so
# every call in that session uses the same one.
_LOCAL_ROOTS: dict[int, str] = {}


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for this library's files.

    The folder is ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  When neither is set and the session runs in local mode, a
    new temporary folder is created and registered as the checkpoint
    directory.  On a cluster an unset directory is an error, because a
    machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_CONF, None) or _LOCAL_ROOTS.get(id(sc))
    context_dir = sc.getCheckpointDir()
    if root and not context_dir:
        sc.setCheckpointDir(root)
    root = root or context_dir
    if root:
        return root.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "models, result tables and checkpoints are written there"
        )
    root = tempfile.mkdtemp(prefix="tabfit-")
    sc.setCheckpointDir(root)
    _LOCAL_ROOTS[id(sc)] = root
    log.info("no checkpoint directory set; using %s for this local session", root)
    return root


def fingerprint(*parts: object) -> str:
    """A short stable digest of the given values, used to name stored models."""
    text = "\x1f".join(repr(p) for p in parts)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def model_path(spark: SparkSession, name: str, *identity: object) -> str:
    """Folder for the model ``name`` trained on the inputs described by ``identity``."""
    return f"{work_root(spark)}/tabfit/models/{name}-{fingerprint(name, *identity)}"


def fresh_path(spark: SparkSession, kind: str, name: str) -> str:
    """A folder no earlier run has used, for one output of one run."""
    return f"{work_root(spark)}/tabfit/{kind}/{name}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that the session can read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(conf).exists(target)


def folder_entries(spark: SparkSession, path: str) -> list[str]:
    """Full paths of what a folder holds, on any file system that the session can read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    return [entry.getPath().toString() for entry in target.getFileSystem(conf).listStatus(target)]


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading the written files back cuts the lineage: later actions on the
    result scan the files instead of recomputing the plan.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def save_result(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a job's result table to a fresh folder and return it read back."""
    return write_table(df, fresh_path(spark, "tables", name))
