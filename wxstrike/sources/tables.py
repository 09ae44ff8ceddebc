"""Reading the input tables.

Every table is read with its explicit schema (no inference), so column types never depend on the
data, and Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TABLE_SCHEMAS


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str, name: str, where: str | None = None,
               args: dict | None = None) -> DataFrame:
    """Read input table ``name`` from the folder ``tables`` with its fixed schema.

    ``where`` is an optional SQL condition with named parameters bound from ``args``, for example
    ``read_table(spark, tables, "strike_reports", "INCIDENT_DATE > :cutoff", {"cutoff": day})``.
    Values are bound, never pasted into the text, and the condition still reaches the scan.
    """
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables, name))
    if where is None:
        return df
    return spark.sql(f"SELECT * FROM {{table}} WHERE {where}", args=args or {}, table=df)


def strike_reports(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "strike_reports")


def strike_updates(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "strike_updates")


def isd_history(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "isd_history")


def weather_obs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "weather_obs")


def load_ledger(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "load_ledger")


def api_responses(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "api_responses")
