"""Landing zone I/O: the location list and the date-partitioned raw Parquet folders.

Raw rows land under `<root>/date=YYYY-MM-DD/` as Snappy Parquet, written with
a declared schema so text columns stay text and types never drift between
files. Publishing a day replaces that day only (dynamic partition overwrite),
so a rerun or a backfill never disturbs the other days.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from garoa import schemas


def scan_locations(spark: SparkSession, path: str) -> DataFrame:
    """The location list with its declared schema; a missing list raises FileNotFoundError.

    Reads Parquet, or the semicolon-separated UTF-8 text list with a header
    when the path ends in `.csv`. Names and states are kept exactly as typed.
    """
    try:
        if path.lower().endswith(".csv"):
            df = (
                spark.read.schema(schemas.LOCATIONS)
                .option("header", True)
                .option("sep", ";")
                .option("encoding", "UTF-8")
                .option("mode", "PERMISSIVE")
                .csv(path)
            )
        else:
            df = spark.read.schema(schemas.LOCATIONS).parquet(path)
        df.inputFiles()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            raise FileNotFoundError(f"location list not found: {path}") from err
        raise
    return df


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of `schema`, in its order and types; absent columns become nulls."""
    present = {f.name: f.dataType for f in df.schema}
    cols: list[Column] = []
    for field in schema:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def publish_raw(df: DataFrame, root: str, schema: T.StructType) -> bool:
    """Writes rows under `root/date=.../`, replacing exactly the landing days present.

    Returns False, writing nothing, when there are no rows. The `rebalance`
    hint lets adaptive execution size the files per day: small days are
    merged into one file and a hot day is split across several tasks.
    """
    rows = conform(df, schema)
    if rows.isEmpty():
        return False
    (
        rows.hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy("date")
        .parquet(root)
    )
    return True


def read_raw(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """A raw landing root read back with its declared schema (`date` as text)."""
    return spark.read.schema(schema).parquet(root)


def read_drifted(
    spark: SparkSession, paths: list[str], schema: T.StructType, footer_readers: int = 16
) -> DataFrame:
    """Stacks raw files whose physical types or column sets differ into one declared schema.

    Parquet cannot read an INT64 column as DOUBLE, so the paths are grouped
    by the schema of their footers, each group is read with its own schema,
    conformed (cast, missing columns as nulls) and the groups are stacked by
    column name. Only footers are read on the driver, `footer_readers` at a
    time; rows are read by tasks.
    """
    from concurrent.futures import ThreadPoolExecutor

    def footer(path: str) -> str:
        return spark.read.parquet(path).schema.json()

    groups: dict[str, list[str]] = {}
    with ThreadPoolExecutor(max_workers=footer_readers) as pool:
        for path, found in zip(paths, pool.map(footer, paths)):
            groups.setdefault(found, []).append(path)
    frames = [
        conform(spark.read.schema(T.StructType.fromJson(json.loads(key))).parquet(*members), schema)
        for key, members in sorted(groups.items())
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
