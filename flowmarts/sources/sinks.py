"""Writers. Counts are taken while writing (``observe``), never by a second action."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_observed(df: DataFrame, write: Callable[[DataFrame], None], name: str = "rows") -> int:
    """Run ``write`` on ``df`` and return the number of rows it wrote.

    The count is an ``observe`` metric collected by the write job itself, so the plan runs
    once. Attach it last (after any sort): observed before a global sort, the sort's
    sampling pass would be counted too.
    """
    obs = Observation(name)
    write(df.observe(obs, F.count(F.lit(1)).alias("n_rows")))
    return int(obs.get["n_rows"])


#: So many rows of readings can be sorted in a small task's memory.
ROWS_PER_TASK = 500_000


def cluster_for_partitions(df: DataFrame, partition_by: list[str], cluster_by: list[str],
                           n_rows: int | None = None) -> DataFrame:
    """Range-partition rows on the partition columns then ``cluster_by`` before a
    partitioned write: each task writes a contiguous run of partition values (few files
    per partition) while a large partition is still split across tasks. With ``n_rows``, the
    number of rows, there are enough tasks to sort them in memory."""
    if n_rows is None:
        return df.repartitionByRange(*partition_by, *cluster_by)
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK + 1)
    return df.repartitionByRange(tasks, *partition_by, *cluster_by)


def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                      dynamic: bool = False, cluster_by: list[str] | None = None) -> int:
    """Replace the Parquet table at ``path`` and return the rows written.

    With ``dynamic=True`` only the partitions present in ``df`` are replaced (dynamic
    partition overwrite); the others stay. ``cluster_by`` lays rows out per
    :func:`cluster_for_partitions`.
    """
    if partition_by and cluster_by:
        df = cluster_for_partitions(df, partition_by, cluster_by)

    def write(d: DataFrame) -> None:
        w = d.write.mode("overwrite")
        if dynamic:
            w = w.option("partitionOverwriteMode", "dynamic")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
    return write_observed(df, write)


def write_named_mart(df: DataFrame, root: str, name: str) -> int:
    """Replace mart ``name`` under ``root`` (``root/name``), leaving the other marts."""
    return overwrite_parquet(df, f"{root.rstrip('/')}/{name}")


def append_json_batches(df: DataFrame, bronze_dir: str, batch_col: str = "batch_id") -> int:
    """Append landed records to bronze as one folder per batch (``batch_id=...``).

    Earlier batches stay; null fields are written explicitly so a re-read with the
    declared schema sees the same rows. The records of a batch meet first, so each batch adds one
    file, however many tasks its records come from.
    """
    def write(d: DataFrame) -> None:
        (d.repartition(batch_col).write.mode("append").option("ignoreNullFields", "false")
          .partitionBy(batch_col).json(bronze_dir))
    return write_observed(df, write)


def replace_json_snapshot(df: DataFrame, path: str) -> int:
    """Replace a dimension snapshot (calendar, weather) stored as JSON lines."""
    def write(d: DataFrame) -> None:
        d.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return write_observed(df, write)


def point_table(spark: SparkSession, database: str, table: str, path: str) -> None:
    """Let catalog table ``database.table`` read the Parquet files at ``path``, creating both if
    missing. An existing table of the same columns changes over in one step, so readers always
    find either its earlier or its new rows."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}")
    name = f"{_quoted(database)}.{_quoted(table)}"
    columns = spark.read.parquet(path).dtypes
    if spark.catalog.tableExists(name) and spark.table(name).dtypes == columns:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source="parquet")


def _quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def publish_tables(spark: SparkSession, marts: dict[str, DataFrame], database: str,
                   prefix: str = "gold_", location: str | None = None) -> list[tuple[str, int]]:
    """Save each mart as catalog table ``database.<prefix><name>``, replacing an earlier
    table of that name and leaving other tables alone.

    Each time the files go to a new folder below ``location`` (by default the warehouse), and the
    table moves there once they are complete. Earlier folders stay for readers that still use them.
    Returns ``(table_name, rows written)`` pairs.
    """
    root = (location or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    written = []
    for name, df in marts.items():
        path = f"{root}/{prefix}{name}/{uuid.uuid4().hex}"
        rows = write_observed(df, lambda d, to=path: d.write.parquet(to))
        point_table(spark, database, f"{prefix}{name}", path)
        written.append((f"{database}.{prefix}{name}", rows))
    return written
