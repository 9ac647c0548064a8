"""Readers. Every reader declares its schema; nothing is inferred from the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowmarts import schemas

TABLE_SCHEMAS: dict[str, StructType] = {
    "road_readings": schemas.BRONZE_READINGS,
    "traffic_responses": schemas.TRAFFIC_RESPONSES,
    "holiday_calendar": schemas.HOLIDAY_CALENDAR,
    "weather_forecasts": schemas.WEATHER_FORECASTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read landed table ``name`` (Parquet) from ``tables_dir`` with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read the silver readings table."""
    return spark.read.schema(schemas.SILVER_READINGS).parquet(path)


def read_bronze_json(spark: SparkSession, bronze_dir: str, multi_line: bool = False) -> DataFrame:
    """Read every landed traffic batch below ``bronze_dir`` as one table of records.

    A batch file holds one JSON array of records (or one record per line); a top-level
    array gives one row per element. Batch folders ``batch_id=...`` become a column.
    """
    return (spark.read.schema(schemas.BRONZE_READINGS)
            .option("multiLine", multi_line).json(bronze_dir))


def read_calendar_json(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a landed holiday-calendar snapshot, one row per period."""
    return spark.read.schema(schemas.HOLIDAY_CALENDAR).option("multiLine", multi_line).json(path)


def read_hourly_documents(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read landed weather documents (any number), keeping their nested ``hourly`` arrays."""
    return spark.read.schema(schemas.WEATHER_FORECASTS).option("multiLine", multi_line).json(path)


def unnest_results(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Response envelopes -> one row per record of ``results``, in array order.

    A response without ``results`` fails the job instead of vanishing silently (a bare
    ``inline`` would drop it). ``keep`` lists envelope columns carried onto every record.
    """
    keep = keep or []
    results = F.coalesce(F.col("results"), F.raise_error(F.lit("response without results")).cast(
        responses.schema["results"].dataType))
    return responses.select(*keep, F.posexplode(results).alias("position", "record")).select(
        *keep, "position", "record.*")
