"""Stored API responses -> raw observation rows.

A 200 body is JSON whose member `daily` or `hourly` holds parallel arrays
(`time` plus one array per variable). Bodies are parsed with `from_json`
against a declared struct of arrays; positions become rows through an
explode of their index, so arrays of unequal length are detected instead of
silently padded, and an absent variable simply yields nulls.

Everything here is a DataFrame transform over the response log: parsing
runs inside the scan's tasks, and the only shuffle is choosing one answer
per hourly request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from garoa import schemas


def payload_schema(member: str, variables: list[str]) -> T.StructType:
    """`{member: {time: [string], <variable>: [double], ...}}`; other members are ignored.

    Measures are declared as doubles: integer-looking values such as weather
    codes parse fine, while declaring integers would null out a whole array
    holding `61.0`.
    """
    inner = T.StructType(
        [T.StructField("time", T.ArrayType(T.StringType()))]
        + [T.StructField(v, T.ArrayType(T.DoubleType())) for v in variables]
    )
    return T.StructType([T.StructField(member, inner)])


DAILY_VARIABLES = list(schemas.DAILY_API_NAMES)
HOURLY_VARIABLES = list(schemas.HOURLY_API_NAMES)


def with_shape(df: DataFrame, member: str, variables: list[str], body: str = "corpo") -> DataFrame:
    """Adds the parsed arrays and their shape to each response row.

    Columns added: `__p` (struct of arrays or null), `__has_arrays` (some array
    present), `__malformed` (present arrays differ in length) and `__n` (the
    common length, 0 when nothing is usable).
    """
    parsed = F.from_json(F.col(body), payload_schema(member, variables))[member]
    names = ["time", *variables]
    lengths = F.array_compact(
        F.array(*[F.when(F.col("__p")[n].isNotNull(), F.size(F.col("__p")[n])) for n in names])
    )
    return (
        df.withColumn("__p", parsed)
        .withColumn("__lengths", lengths)
        .withColumn("__has_arrays", F.size("__lengths") > 0)
        .withColumn("__malformed", F.size(F.array_distinct("__lengths")) > 1)
        .withColumn(
            "__n",
            F.when(F.col("__malformed"), F.lit(0)).otherwise(
                F.coalesce(F.array_max("__lengths"), F.lit(0))
            ),
        )
        .drop("__lengths")
    )


def positions(n: Column) -> Column:
    """0 .. n-1, or an empty array when n is 0 (never a reversed sequence)."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def item_at(member_col: str, i: Column) -> Column:
    return F.try_element_at(F.col(f"__p.{member_col}"), i + 1)


def raw_daily_from_responses(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Daily 200 responses -> raw daily rows with the location's list attributes.

    One row per array position. A response whose present arrays differ in
    length yields nothing (it is a failure for the collector), and empty
    arrays yield nothing. Replayed requests yield their rows again.
    """
    shaped = with_shape(
        responses.where((F.col("grao") == "diario") & (F.col("status_http") == 200)),
        "daily",
        DAILY_VARIABLES,
    )
    # Bodies without arrays or with unequal ones have no positions. A filter on
    # that would be pushed below the parse and repeat it for each condition.
    exploded = shaped.select(
        "resposta_id", "codigo_ibge", "data_pedida", "__p", F.explode(positions(F.col("__n"))).alias("i")
    )
    measures = []
    for api, column in schemas.DAILY_API_NAMES.items():
        value = item_at(api, F.col("i"))
        if column == "codigo_tempo_wmo":
            value = value.try_cast("int")
        measures.append(value.alias(column))
    rows = exploded.select(
        "resposta_id",
        item_at("time", F.col("i")).alias("data"),
        *measures,
        "codigo_ibge",
        F.col("data_pedida").alias("date"),
    )
    return rows.join(locations.select(*schemas.LOCATIONS.names), "codigo_ibge").select(
        "resposta_id",
        "data",
        *schemas.DAILY_MEASURES,
        "codigo_ibge",
        "nome",
        "nome_uf",
        "latitude",
        "longitude",
        "date",
    )


HOURLY_REQUEST = ["execucao_id", "codigo_ibge", "data_pedida"]


def hourly_shapes(responses: DataFrame) -> DataFrame:
    """Hourly response rows with their parsed arrays, shape and answer priority.

    Priority 2: an archive 200 whose `time` array is non-empty (even if every
    value is null). Priority 1: a forecast 200, the fallback. 0: unusable.
    `__yield` is how many rows the body gives for the requested day.
    """
    shaped = with_shape(
        responses.where(F.col("grao") == "horario"), "hourly", HOURLY_VARIABLES
    )
    ok = F.col("status_http") == 200
    archive = F.col("endpoint") == "archive"
    usable_archive = archive & ok & F.coalesce(F.size(F.col("__p.time")) > 0, F.lit(False))
    forecast_ok = (F.col("endpoint") == "forecast") & ok
    day_hits = F.size(
        F.filter(F.col("__p.time"), lambda t: t.startswith(F.col("data_pedida")))
    )
    return shaped.withColumn(
        "__priority", F.when(usable_archive, 2).when(forecast_ok, 1).otherwise(0)
    ).withColumn(
        "__yield",
        F.when(F.col("__malformed"), 0)
        .when(archive, F.col("__n"))
        .otherwise(F.coalesce(day_hits, F.lit(0))),
    )


def chosen_hourly_answers(shapes: DataFrame) -> DataFrame:
    """One chosen answer per hourly request with its parsed arrays: the best priority, then the latest attempt."""
    answer = F.struct("__priority", "resposta_id", "endpoint", "__p", "__n")
    best = F.max_by(answer, F.struct("__priority", "tentativa", "resposta_id")).alias("__best")
    return (
        shapes.groupBy(*HOURLY_REQUEST)
        .agg(best)
        .where(F.col("__best.__priority") > 0)
        .select("codigo_ibge", "data_pedida", "__best.*")
    )


def raw_hourly_from_responses(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Hourly responses -> raw hourly rows, archive first, forecast as fallback.

    Forecast bodies keep only the positions of the requested day. A chosen
    body with unequal arrays yields nothing. Rows carry the list's name,
    state and coordinates but no location id, as the collector lands them.
    """
    exploded = chosen_hourly_answers(hourly_shapes(responses)).select(
        "resposta_id", "codigo_ibge", "endpoint", "data_pedida", "__p",
        F.explode(positions(F.col("__n"))).alias("i"),
    )
    rows = exploded.select(
        "resposta_id",
        "codigo_ibge",
        "endpoint",
        item_at("time", F.col("i")).alias("data_hora"),
        *[item_at(api, F.col("i")).alias(column) for api, column in schemas.HOURLY_API_NAMES.items()],
        F.col("data_pedida").alias("date"),
    ).where((F.col("endpoint") == "archive") | F.col("data_hora").startswith(F.col("date")))
    names = locations.select(
        "codigo_ibge",
        F.col("nome").alias("municipio"),
        F.col("nome_uf").alias("uf"),
        "latitude",
        "longitude",
    )
    return rows.join(names, "codigo_ibge").select(
        "resposta_id",
        "codigo_ibge",
        "endpoint",
        "data_hora",
        "municipio",
        "uf",
        "latitude",
        "longitude",
        *schemas.HOURLY_MEASURES,
        "date",
    )


def landed_hourly(rows: DataFrame) -> DataFrame:
    """Raw hourly rows in the landed 10-column layout (no id, no response columns)."""
    return rows.select(*schemas.RAW_HOURLY.names)


def landed_daily(rows: DataFrame) -> DataFrame:
    """Raw daily rows in the landed 19-column layout, weather code stored as double."""
    return rows.withColumn("codigo_tempo_wmo", F.col("codigo_tempo_wmo").cast("double")).select(
        *schemas.RAW_DAILY.names
    )
