"""Spark session helpers and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings that suit the jobs in this package: UTC everywhere (all day and hour
# buckets are UTC), adaptive execution for partition coalescing and skew joins.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "darkq", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults, overridable by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for checkpoints, set from ``spark.checkpoint.dir`` where it is not set yet."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # getCheckpointDir adds a per-application folder; keep it, it is shared.
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    # Local mode only: a private temporary folder is shared by construction.
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="darkq-checkpoints-"))
    return sc.getCheckpointDir()


def shared_dir(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A folder under the session's checkpoint directory for job outputs and state.

    With ``unique`` (the default) a fresh sub-folder is made per call, so
    concurrent jobs never share output paths.
    """
    root = checkpoint_root(spark)
    path = "/".join([root.rstrip("/"), "darkq", *parts])
    if unique:
        path = f"{path}/{uuid.uuid4().hex}"
    return path


def local_path(path: str) -> str | None:
    """The local file-system path for a ``file:`` URI, or None for remote stores."""
    if path.startswith("file:"):
        stripped = path[len("file:"):]
        while stripped.startswith("//"):
            stripped = stripped[1:]
        return stripped
    if "://" in path:
        return None
    return os.path.abspath(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Jobs that run Python on executors (the capture reader, pandas
    functions) need it there.  A zip of the package is written once per
    application into the shared checkpoint folder and added with
    ``addPyFile``, so every executor fetches the same copy.
    """
    import io

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import darkq

    root = os.path.dirname(os.path.abspath(darkq.__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for here, _dirs, files in os.walk(root):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(here, name)
                    zf.write(full, os.path.join("darkq", os.path.relpath(full, root)))
    target = f"{shared_dir(spark, 'package')}/darkq.zip"
    jvm = sc._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(target)
    out = jpath.getFileSystem(sc._jsc.hadoopConfiguration()).create(jpath, True)
    out.write(bytearray(buffer.getvalue()))
    out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system for the path."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)
