"""Result sinks: atomic snapshots and per-run history tables.

* A **snapshot** table is replaced as a whole. Every write goes to a fresh version
  folder and is published by a small commit marker written afterwards, so a reader
  sees the old or the new version and never a half-written one; a failed write leaves
  no visible version at all.
* A **history** table holds the rows of many sessions. Every write of a session goes to
  a fresh folder, and a commit marker written afterwards makes it the session's rows,
  also when it has none. A rerun that fails leaves the old rows readable, and other
  sessions are never touched. One marker can switch several tables of a session together.

Both live under a shared folder. On a cluster that folder is the one named by
``spark.checkpoint.dir`` (or the SQL warehouse), never a machine-local temp folder.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_COMMITS = "_commits"
_COMMIT_SCHEMA = StructType([StructField("version", StringType(), False)])
_RUN_SCHEMA = "result_table string, session_id long, version string"
#: Folders that ``materialize`` made since ``intermediate_tables`` was entered.
_intermediate: ContextVar[list[str] | None] = ContextVar("intermediate", default=None)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate and result tables.

    Uses ``spark.checkpoint.dir`` when the cluster names one, else the SQL warehouse.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run's table."""
    return f"{shared_root(spark)}/custvalue/{name}-{uuid.uuid4().hex[:12]}"


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, dest: str) -> str:
    """Replace the table at ``dest`` with ``df`` as one atomic snapshot; returns the version."""
    spark = df.sparkSession
    version = _new_version()
    df.write.mode("errorifexists").parquet(f"{dest}/snapshot={version}")
    # The marker is written only after the data job has committed.
    (spark.createDataFrame([(version,)], _COMMIT_SCHEMA)
     .coalesce(1).write.mode("errorifexists").parquet(f"{dest}/{_COMMITS}/v={version}"))
    return version


def read_if_written(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been written yet. Any
    other failure to read it is raised."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_version(spark: SparkSession, dest: str) -> str | None:
    markers = read_if_written(spark, f"{dest}/{_COMMITS}/*", _COMMIT_SCHEMA)
    if markers is None:
        return None
    row = markers.agg(F.max("version")).first()
    return row[0] if row else None


def read_snapshot(spark: SparkSession, dest: str) -> DataFrame:
    """The newest committed snapshot of ``dest``."""
    version = current_version(spark, dest)
    if version is None:
        raise FileNotFoundError(f"no committed snapshot at {dest}")
    return spark.read.parquet(f"{dest}/snapshot={version}")


def remove_folders(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders that this run has made."""
    jvm = spark.sparkContext._jvm
    for path in paths:
        place = jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def publish_session(tables: dict[str, DataFrame], root: str, session_id: int, run_ts: int | None = None) -> None:
    """Make ``tables`` the session's rows in the result tables of those names under
    ``root``, all at once, stamped with ``session_id`` (and ``run_ts`` as a UTC timestamp
    when given). When a write fails, readers keep the session's old rows in every table,
    and what was written is removed."""
    spark = next(iter(tables.values())).sparkSession
    version, written = _new_version(), []
    try:
        for name, df in tables.items():
            stamped = df.drop("session_id")
            if run_ts is not None:
                stamped = stamped.withColumn("run_ts", F.timestamp_seconds(F.lit(int(run_ts))))
            written.append(f"{root}/{name}/version={version}")
            stamped.write.mode("errorifexists").parquet(f"{written[-1]}/session_id={int(session_id)}")
    except Exception:
        remove_folders(spark, written)
        raise
    marks = spark.createDataFrame([(name, int(session_id), version) for name in tables], _RUN_SCHEMA)
    marks.coalesce(1).write.mode("errorifexists").parquet(f"{root}/{_COMMITS}/v={version}")


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All sessions of a result table, each as last published, with ``session_id``."""
    marks = read_if_written(spark, f"{root}/{_COMMITS}/*", _RUN_SCHEMA)
    newest = [] if marks is None else marks.where(F.col("result_table") == name).groupBy("session_id").agg(F.max("version").alias("version")).collect()
    if not newest:
        raise FileNotFoundError(f"no session of {name} published at {root}")
    paths = [f"{root}/{name}/version={r['version']}/session_id={r['session_id']}" for r in newest]
    df = spark.read.option("basePath", f"{root}/{name}").parquet(*paths)
    return df.drop("version").withColumn("session_id", F.col("session_id").cast("long"))


def append_history(df: DataFrame, dest: str, session_id: int, run_ts: int | None = None) -> None:
    """Add one run's rows to a history table, stamped with ``session_id`` (and
    ``run_ts`` as a UTC timestamp when given). Rerunning a session replaces only it, and
    only when its new rows are written."""
    publish_session({"rows": df}, dest, session_id, run_ts)


def read_history(spark: SparkSession, dest: str) -> DataFrame:
    """All runs of a history table, with ``session_id`` as a bigint column."""
    return read_published(spark, dest, "rows")


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``materialize`` writes in this block when it ends."""
    made: list[str] = []
    before = _intermediate.set(made)
    try:
        yield
    finally:
        _intermediate.reset(before)
        remove_folders(spark, made)


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """For queries with very many computed columns: the JVM never compiles a method of more
    than 8000 bytes, so in this block Spark makes several shorter ones of such a step."""
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "8000")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    Cuts the lineage before a result is reused by several actions (fitting, then
    scoring), so a lost executor costs a re-read of this table rather than a replay
    of the whole upstream plan.
    """
    spark = df.sparkSession
    path = new_location(spark, name)
    if (made := _intermediate.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)
