"""Session settings and shared folders.

On a cluster the session is created by the platform; the library only reads
``spark.checkpoint.dir`` from it and writes lineage cuts and job outputs
under that shared folder. A local folder is chosen only when the setting is
absent, as in tests on one machine.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "inventa") -> SparkSession:
    """A single-machine session for tests and small runs."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in DEFAULT_CONF.items():
        b = b.config(k, v)
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions)).config("spark.driver.memory", "8g")
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder. If none is set, a session on one machine gets
    a fresh local one; on a cluster that is an error, since executors would each
    write to their own disk."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = new_local_folder(spark.sparkContext.master)
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir() or d


def new_local_folder(master: str) -> str:
    if not re.fullmatch(r"local(\[[^\]]*\])?", master):
        raise ValueError(f"spark.checkpoint.dir must name a folder that the driver and all executors of {master} share")
    return tempfile.mkdtemp(prefix="inventa-ckpt-")


_CREATED: dict = {}


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one output.
    The folder is recorded so :func:`release_work` can remove it later."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{base}/inventa-out/{name}-{uuid.uuid4().hex[:12]}"
    _CREATED.setdefault(id(spark._jsparkSession), []).append(path)
    return path


def release_work(spark: SparkSession) -> int:
    """Delete the folders this session created with :func:`work_dir` (lineage
    cuts, staged outputs); nothing else is touched. Call it only when no
    DataFrame returned by a job is still needed, since those may read from
    these folders. Returns the number of folders removed."""
    paths = _CREATED.pop(id(spark._jsparkSession), [])
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    for p in paths:
        jp = jvm.org.apache.hadoop.fs.Path(p)
        fs = jp.getFileSystem(conf)
        if fs.exists(jp):
            fs.delete(jp, True)
            removed += 1
    return removed


def is_local_path(path: str) -> bool:
    return path.startswith("/") or path.startswith("file:")


def local_fs_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def exists_local(path: str) -> bool:
    return is_local_path(path) and os.path.exists(local_fs_path(path))


_SHIPPED: set = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable in Python workers (once per context).

    The package is zipped under the shared checkpoint folder and added with
    ``addPyFile``. When that folder is not a local path (a cluster store),
    the package is expected to be installed on the executors already, as it
    is when jobs are submitted with ``--py-files``.
    """
    import zipfile

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    base = ensure_checkpoint_dir(spark)
    if not is_local_path(base):
        _SHIPPED.add(key)
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    target_dir = os.path.join(local_fs_path(base), "inventa-py", uuid.uuid4().hex[:12])
    os.makedirs(target_dir, exist_ok=True)
    target = os.path.join(target_dir, "inventa.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, _, files in os.walk(pkg):
            if "__pycache__" in dirpath:
                continue
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(key)


def spread(df, *keys: str):
    """Deal rows out by ``keys`` before a Python-heavy step. Box pruning leaves an
    area's candidates in the few files that hold it, so without this the exact
    geometry of a whole AOI runs in a handful of tasks. Spark sets the number of
    partitions by their size, and splits those that a hot key makes too large."""
    return df.hint("rebalance", *keys)


def materialize(df, name: str):
    """Write ``df`` as a Parquet table under the shared checkpoint folder and
    read it back: a lineage cut for results used more than once, so their
    upstream (Python geometry included) runs once, and a lost executor
    costs a re-read rather than a recomputation."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str):
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def small_splits(spark: SparkSession):
    """Queries run inside read tables in about four splits for each core. By default Spark makes
    one for each core and often one more, which then keeps the others waiting for as long again."""
    return _setting(spark, "spark.sql.files.minPartitionNum", str(4 * spark.sparkContext.defaultParallelism))


@contextmanager
def dropping_shuffles(spark: SparkSession):
    """Spark deletes the shuffle files of each query run inside as soon as it ends. Otherwise
    they stay on the executors' disks until the driver collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
