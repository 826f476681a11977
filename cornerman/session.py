"""Session helpers: shipping the package to Python workers and locating the
shared checkpoint folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()
_LOCAL_CHECKPOINT: dict[str, str] = {}
_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make ``cornerman`` importable on executors' Python workers.

    Jobs that run Python on executors (page parsing, string distances) pickle
    functions by module reference, so workers must import this package. The
    package is zipped once per SparkContext and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    with _LOCK:
        if key in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        staging = tempfile.mkdtemp(prefix="cornerman-pkg-")
        archive = os.path.join(staging, "cornerman.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, _dirs, files in os.walk(pkg_dir):
                if "__pycache__" in root:
                    continue
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(root, name)
                        rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                        zf.write(full, rel)
        sc.addPyFile(archive)
        _SHIPPED.add(key)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage by whoever owns the
    session. Only a local-mode session without the setting gets a fresh
    folder of its own, which is then recorded in the session.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    ctx_dir = sc.getCheckpointDir()
    if conf_dir:
        if not ctx_dir:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage"
        )
    local_dir = _LOCAL_CHECKPOINT.get(sc.applicationId)
    if local_dir is None:
        local_dir = tempfile.mkdtemp(prefix="cornerman-ckpt-")
        _LOCAL_CHECKPOINT[sc.applicationId] = local_dir
        sc.setCheckpointDir(local_dir)
        try:
            spark.conf.set("spark.checkpoint.dir", local_dir)
        except Exception:
            # Some deployments refuse to change core settings at run time;
            # the SparkContext already records the folder.
            pass
    return local_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root."""
    import uuid

    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


class Scratch:
    """Copies of tables that a job writes on its way and deletes at its end.

    Used as ``with Scratch(spark, name) as scratch``. Only the job's own new
    folder under the checkpoint root is deleted; what the job returns must not
    read from it.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.copies = spark, scratch_path(spark, name), 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back, which also cuts its lineage."""
        self.copies += 1
        path = f"{self.folder}/{self.copies}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_error) -> None:
        path, files = _hadoop_path(self.spark, self.folder)
        files.delete(path, True)


def _hadoop_path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    found, files = _hadoop_path(spark, path)
    return files.exists(found)


def kept_folder(spark: SparkSession, tables_dir: str) -> str:
    """The shared folder for what jobs over ``tables_dir`` keep between runs."""
    return f"{checkpoint_root(spark)}/kept-{hashlib.sha256(tables_dir.encode()).hexdigest()[:16]}"
