"""Where jobs keep the tables, models and stream checkpoints they write.

Everything lives under the shared folder named by ``spark.checkpoint.dir``, so
every executor and a restarted driver see the same files. A local session
without that setting gets a fresh private folder; a cluster session without it
is refused, because a machine-local folder would not survive a lost executor.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def _configured_dir(spark: SparkSession) -> str | None:
    d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d:
        try:
            d = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            d = None
    return d or None


def shared_root(spark: SparkSession) -> str:
    """Root folder for this library's outputs, and make sure RDD/Dataset
    checkpointing points into the shared folder as well."""
    sc = spark.sparkContext
    base = _configured_dir(spark)
    if base is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs need a shared folder for "
                "their tables, models and stream checkpoints"
            )
        key = sc.applicationId
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="paylens-")
        base = _LOCAL_ROOTS[key]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(base, "rdd-checkpoints"))
    return os.path.join(base, "paylens")


def data_key(*parts: object) -> str:
    """Short stable digest of the inputs an output depends on."""
    h = hashlib.sha1("|".join(str(p) for p in parts).encode()).hexdigest()
    return h[:16]


def path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(shared_root(spark), *parts)


def exists(spark: SparkSession, location: str) -> bool:
    """Whether there is a file or folder, in any store that Spark can reach."""
    p = spark._jvm.org.apache.hadoop.fs.Path(location)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as ``--py-files``
    would): zip it into the shared folder once per application and register
    the archive with the SparkContext. When the shared folder is not a local
    path, the package is expected to reach executors through ``--py-files``
    or an installed wheel, and nothing is shipped."""
    import zipfile

    with _SHIPPING:  # jobs may start at the same time
        sc = spark.sparkContext
        if sc.applicationId in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        parent = os.path.dirname(pkg_dir)
        out_dir = path(spark, "pyfiles", sc.applicationId)
        if "://" in out_dir and not out_dir.startswith("file:"):
            _SHIPPED.add(sc.applicationId)
            return
        local_dir = out_dir[len("file:"):] if out_dir.startswith("file:") else out_dir
        os.makedirs(local_dir, exist_ok=True)
        archive = os.path.join(local_dir, "paylens.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, dirs, files in os.walk(pkg_dir):
                dirs[:] = [d for d in dirs if d != "__pycache__"]
                for f in files:
                    if f.endswith((".py", ".sql")):
                        full = os.path.join(root, f)
                        zf.write(full, os.path.relpath(full, parent))
        sc.addPyFile(archive)
        _SHIPPED.add(sc.applicationId)


def stage(df, label: str = "stage", partition_by: tuple[str, ...] = ()):
    """Write ``df`` once as Parquet under the shared folder and return a
    DataFrame reading it back.

    This cuts the lineage: later jobs re-read the stored rows instead of
    recomputing the plan, and a lost executor costs a re-read, not a rerun of
    the upstream joins. The plan runs exactly once, which an un-persisted
    eager ``checkpoint()`` does not guarantee."""
    import uuid

    spark = df.sparkSession
    p = path(spark, "stages", spark.sparkContext.applicationId, f"{label}-{uuid.uuid4().hex[:12]}")
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(p)
    return spark.read.schema(df.schema).parquet(p) if partition_by else spark.read.parquet(p)
