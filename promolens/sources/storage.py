"""Where jobs keep their tables, and how a table is replaced atomically.

Tables live under a shared base folder. By default that is a ``promolens``
folder inside the folder the cluster names in ``spark.checkpoint.dir`` (the
SparkContext checkpoint directory), so every executor sees it.

A table is a folder of immutable versions. Writing a table writes a new
version folder and, once Spark has committed it (``_SUCCESS``), readers pick
it as the newest committed version. A write stopped part-way therefore
leaves the previous version in place, and the next write completes the
replacement. Superseded versions are left for a retention job.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def checkpoint_base(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Taken from the SparkContext (``spark.checkpoint.dir``). Only when none
    is set and Spark runs in local mode is a fresh folder created for the
    session; on a cluster an unset directory is an error.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="promolens-ckpt-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return (sc.getCheckpointDir() or _LOCAL_FALLBACK[key]).rstrip("/")


def warehouse(spark: SparkSession, base: str | None = None) -> str:
    """Base folder for clean tables and stored reports."""
    if base:
        return base.rstrip("/")
    configured = spark.conf.get("promolens.warehouse", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_base(spark) + "/promolens"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and fs.exists(
                spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(name)
    return sorted(out)


def current_version_path(spark: SparkSession, table_dir: str) -> str | None:
    versions = _committed_versions(spark, table_dir)
    return f"{table_dir}/{versions[-1]}" if versions else None


def write_table(df: DataFrame, spark: SparkSession, base: str, name: str,
                partition_by: list[str] | None = None,
                sort_within: list[str] | None = None, rows_per_file: int = 0) -> str:
    """Replace table ``name`` under ``base`` with ``df``; returns the new version path.

    With ``rows_per_file`` a task starts a new file after so many rows.
    """
    table_dir = f"{base}/{name}"
    version = f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    target = f"{table_dir}/{version}"
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def read_table(spark: SparkSession, base: str, name: str, schema: str | None = None) -> DataFrame:
    """Read the newest committed version of table ``name`` (optionally with a fixed schema)."""
    path = current_version_path(spark, f"{base}/{name}")
    if path is None:
        raise FileNotFoundError(f"no committed version of table {name!r} under {base}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


def has_table(spark: SparkSession, base: str, name: str) -> bool:
    return current_version_path(spark, f"{base}/{name}") is not None


def job_dir(spark: SparkSession, job: str, source: str, base: str | None = None) -> str:
    """A stable per-(job, source) folder for checkpoints and outputs, so reruns resume."""
    import hashlib
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{warehouse(spark, base)}/jobs/{job}/{digest}"


def list_committed(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Committed (``_SUCCESS``) subfolders of ``folder`` whose names start with ``prefix``."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix) and fs.exists(
                spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(name)
    return sorted(out)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def write_partitioned_version(df: DataFrame, spark: SparkSession, base: str, name: str,
                              part_col: str) -> str:
    """Write ``df`` as a new version holding only the partitions it contains.

    Readers combine, per partition value, the newest committed version that
    holds it (``partition_paths``), so a merge rewrites only the
    partitions it touches.
    """
    target = f"{base}/{name}/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").partitionBy(part_col).parquet(target)
    return target


def partition_paths(spark: SparkSession, base: str, name: str, part_col: str) -> dict[str, str]:
    """The newest committed folder per partition value of a table written by ``write_partitioned_version``."""
    table_dir = f"{base}/{name}"
    latest: dict[str, str] = {}
    for v in _committed_versions(spark, table_dir):
        fs, p = _fs(spark, f"{table_dir}/{v}")
        for st in fs.listStatus(p):
            pname = st.getPath().getName()
            if st.isDirectory() and pname.startswith(part_col + "="):
                latest[pname.split("=", 1)[1]] = f"{table_dir}/{v}/{pname}"
    return latest
