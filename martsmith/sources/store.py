"""Writing model results and keeping state between runs.

Plain Parquet has no transactions, and overwriting a path that the query
itself reads deletes the input before the job fails. So every write of a
named table goes to a fresh version folder, and a reader takes the newest
version whose write job committed (Spark's committer leaves ``_SUCCESS``
only after every task has finished). A half-written version is never read,
a stopped job leaves the previous version in force, and the next run simply
writes a newer version.

State lives under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every session has to name.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION_PREFIX = "version-"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; it has to be set, since executors can't share a local one."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/martsmith/{job}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Within the block, Spark lists many files or folders in one task per core.

    By default it starts a task for each of them, which takes far longer than the
    listing when there are thousands. The session's own setting returns afterwards.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(name, before)


class TableStore:
    """Named, versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _committed(self, name: str) -> dict[int, str]:
        """Committed versions of a table: version number to folder."""
        out: dict[int, str] = {}
        base = self._table_dir(name)
        for entry in list_dir(self.spark, base):
            if entry.startswith(_VERSION_PREFIX) and path_exists(
                self.spark, f"{base}/{entry}/_SUCCESS"
            ):
                number = int(entry[len(_VERSION_PREFIX):].split("-")[0])
                out[number] = f"{base}/{entry}"
        return out

    def committed_versions(self, name: str) -> list[int]:
        return sorted(self._committed(name))

    def _attempt_path(self, name: str, version: int) -> str:
        # Each attempt writes its own folder, so a retry never touches the
        # files of an attempt that stopped half-way.
        return f"{self._table_dir(name)}/{_VERSION_PREFIX}{version:06d}-{uuid.uuid4().hex[:8]}"

    def exists(self, name: str) -> bool:
        return bool(self.committed_versions(name))

    def latest_version(self, name: str) -> int:
        """Number of the newest committed version, 0 when there is none."""
        versions = self.committed_versions(name)
        return versions[-1] if versions else 0

    def read(self, name: str) -> DataFrame | None:
        """The newest committed version, or None when the table was never written."""
        committed = self._committed(name)
        if not committed:
            return None
        return self.spark.read.parquet(committed[max(committed)])

    def read_versions(self, name: str) -> DataFrame | None:
        """The rows of all committed versions together, or None when the table was never written."""
        committed = self._committed(name)
        return self.spark.read.parquet(*committed.values()) if committed else None

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
              version: int | None = None) -> DataFrame:
        """Write ``df`` as a new version of ``name`` and return the stored rows.

        ``version`` defaults to the next number; a caller that numbers its own
        versions (a stream, by micro-batch) passes it explicitly. Returning a
        fresh read of the stored files cuts the lineage, so later steps never
        recompute the write's input.
        """
        nxt = version if version is not None else self.latest_version(name) + 1
        path = self._attempt_path(name, nxt)
        # Smaller than Spark's default for Parquet, and as fast to read.
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def row_count(self, name: str) -> int | None:
        df = self.read(name)
        return None if df is None else df.count()


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model under a name without storing rows (a temporary view)."""
    df.createOrReplaceTempView(name)
    return df


def materialize_table(store: TableStore, df: DataFrame, name: str) -> DataFrame:
    """Replace a named table with a query's result; the old version stays until this one commits."""
    return store.write(df, name)


def materialize_catalog_table(df: DataFrame, name: str) -> DataFrame:
    """Replace a catalog table ``schema.table`` with a query's result, creating the schema.

    For warehouses whose catalog manages the storage. A query must not read
    the table it replaces; use :class:`TableStore` for state that feeds its
    own next version.
    """
    spark = df.sparkSession
    if "." in name:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    df.write.mode("overwrite").saveAsTable(name)
    return spark.table(name)


def load_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each table, as a load audit."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def record_row_counts(store: TableStore, names: list[str], audit_name: str = "load_audit") -> DataFrame:
    """Count the rows of each stored table and write the counts as an audit table."""
    stored = {name: store.read(name) for name in names}
    stored = {name: df for name, df in stored.items() if df is not None}
    if not stored:
        return store.spark.createDataFrame([], "table_name string, row_count bigint")
    return store.write(load_row_counts(stored), audit_name)
