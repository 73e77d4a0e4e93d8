"""Registering table folders in the session catalog with a comment and a quality tag."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    partition_cols: list[str],
    comment: str,
    quality: str,
) -> None:
    """Points the catalog entry `name` at the Parquet folder `path`, tagged with its quality layer.

    Tables are external: re-registering replaces the catalog entry only, never
    the files. A new database is located under the shared checkpoint folder.
    """
    from garoa.session import checkpoint_root

    database = name.split(".")[0] if "." in name else None
    if database:
        location = f"{checkpoint_root(spark)}/garoa/catalog/{database}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote(location)}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    ordered = [f for f in schema if f.name not in partition_cols] + [
        f for f in schema if f.name in partition_cols
    ]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered)
    partitioned = f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet {partitioned} "
        f"LOCATION {_quote(path)} COMMENT {_quote(comment)} "
        f"TBLPROPERTIES ('quality' = {_quote(quality)})"
    )
