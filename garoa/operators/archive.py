"""What the stored hourly answers say about the weather service itself.

The archive service is some days behind, so recent hours come from forecasts. These
transforms read the response log to see how far behind it is, how good forecasts
turn out to be, and which answer is the best one known for each hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from garoa import schemas
from garoa.functions.calendar import parse_day
from garoa.sources import payloads
from garoa.sources.fetch import TIMEZONE


def local_day(instant: Column | str) -> Column:
    """The São Paulo day of an instant, whatever the session's time zone."""
    shifted = F.from_utc_timestamp(instant, TIMEZONE)
    return F.date_from_unix_date(F.floor(F.unix_seconds(shifted) / 86400).cast("int"))


def _hourly_answers(responses: DataFrame, endpoints: tuple[str, ...] = ("archive", "forecast")) -> DataFrame:
    """Hourly requests with their parsed arrays; only bodies of status 200 from `endpoints` are parsed."""
    hourly = responses.where("grao = 'horario'")
    body = F.when((F.col("status_http") == 200) & F.col("endpoint").isin(*endpoints), F.col("corpo"))
    return payloads.with_shape(hourly.withColumn("__body", body), "hourly", payloads.HOURLY_VARIABLES, "__body")


def archive_lag(responses: DataFrame) -> DataFrame:
    """Per collection run, how many days the archive was behind the run's day.

    A run knows every day that was delivered, to any run, by the time its own last
    answer came. For each location, and once for all of them together, deliveries
    and runs are put in order of time, and the greatest day so far is what a run
    knows. A day counts with its first delivery only, so the series of a location
    is no longer than its calendar and its runs.
    """
    measured = [F.coalesce(F.size(F.array_compact(F.col("__p")[v])) > 0, F.lit(False)) for v in payloads.HOURLY_VARIABLES]
    some = measured[0]
    for one in measured[1:]:
        some = some | one
    day = F.when(some & ~F.col("__malformed"), parse_day("data_pedida")).alias("day")
    # Each row stands for its location and for all of them.
    everywhere = F.explode(F.array(F.lit(False), F.lit(True))).alias("everywhere")
    location = F.when(~F.col("everywhere"), F.col("codigo_ibge")).alias("codigo_ibge")
    rows = _hourly_answers(responses, ("archive",)).select("execucao_id", "codigo_ibge", "recebido_em", day, everywhere)
    delivered = (
        rows.groupBy("everywhere", location, "day")
        .agg(F.min("recebido_em").alias("at"))
        .where("day IS NOT NULL")
        .select("everywhere", "codigo_ibge", "at", "day", F.lit(None).cast("bigint").alias("execucao_id"))
    )
    runs = responses.where("grao = 'horario'").groupBy("execucao_id").agg(
        local_day(F.min("recebido_em")).alias("dia_execucao"), F.max("recebido_em").alias("at")
    )
    asked = responses.where("grao = 'horario'").select("execucao_id", "codigo_ibge", everywhere)
    asked = asked.select("execucao_id", "everywhere", location).distinct().join(runs, "execucao_id")
    so_far = Window.partitionBy("everywhere", "codigo_ibge").orderBy("at")  # rows of the same instant included
    known = (
        delivered.unionByName(asked, allowMissingColumns=True)
        .withColumn("known", F.max("day").over(so_far))
        .where("execucao_id IS NOT NULL")
    )
    behind = F.datediff("dia_execucao", "known")
    return known.groupBy("execucao_id", "dia_execucao").agg(
        F.max(F.when(F.col("everywhere"), F.col("known"))).alias("ultimo_dia"),
        F.max(F.when(F.col("everywhere"), behind)).alias("dias_atraso"),
        F.count(F.when(~F.col("everywhere"), True)).alias("locais"),
        F.avg(F.when(~F.col("everywhere"), behind)).alias("atraso_medio"),
    )


def _positions(answers: DataFrame, *keep: str) -> DataFrame:
    """One row per array position with its `time` and measures; malformed bodies have none."""
    at = F.explode(payloads.positions(F.col("__n"))).alias("i")
    measures = [payloads.item_at(api, F.col("i")).alias(column) for api, column in schemas.HOURLY_API_NAMES.items()]
    return answers.select(*keep, "__p", at).select(*keep, payloads.item_at("time", F.col("i")).alias("data_hora"), *measures)


def forecast_accuracy(responses: DataFrame) -> DataFrame:
    """How far forecast hours lie from what the archive later says, by days ahead.

    Forecasts and archive values of one location and hour meet in one window, so
    each body is parsed once and rows are shuffled once. Of several archive values
    the one received last counts. Hours without both measures are left out.
    """
    rows = _positions(_hourly_answers(responses), "codigo_ibge", "endpoint", "recebido_em", "resposta_id")
    rows = rows.where("data_hora IS NOT NULL AND temperatura_c IS NOT NULL AND precipitacao_mm IS NOT NULL")
    answer = F.struct("recebido_em", "resposta_id", "temperatura_c", "precipitacao_mm")
    hour = Window.partitionBy("codigo_ibge", "data_hora")
    archived = F.max(F.when(F.col("endpoint") == "archive", answer)).over(hour).alias("archived")
    pairs = rows.select("*", archived).where("endpoint = 'forecast' AND archived IS NOT NULL")
    measures = []
    for name, column in (("temp", "temperatura_c"), ("chuva", "precipitacao_mm")):
        measures += [
            F.avg(column).alias(f"{name}_prevista"),
            F.avg(f"archived.{column}").alias(f"{name}_arquivo"),
            F.avg(F.abs(F.col(column) - F.col(f"archived.{column}"))).alias(f"{name}_erro_abs"),
        ]
    ahead = F.datediff(F.substring("data_hora", 1, 10).try_cast("date"), local_day("recebido_em")).alias("horizonte")
    return pairs.groupBy(ahead).agg(F.count("*").alias("horas"), *measures)


def best_answers(responses: DataFrame) -> DataFrame:
    """The best known answer for each hour that was asked for, merged over all runs.

    An answer with a measure beats an empty one, then the archive beats a
    forecast, then the later answer wins. Rows that the archive has not filled yet
    are `provisorio`: they are to be collected again.
    """
    rows = _positions(_hourly_answers(responses), "codigo_ibge", "data_pedida", "endpoint", "recebido_em", "resposta_id")
    filled = F.coalesce(*schemas.HOURLY_MEASURES).isNotNull()
    answer = F.struct(
        filled.alias("filled"), (F.col("endpoint") == "archive").alias("archived"), "recebido_em", "resposta_id", "endpoint",
        *schemas.HOURLY_MEASURES,
    )
    best = (
        rows.where(F.col("data_hora").startswith(F.col("data_pedida")))
        .groupBy("codigo_ibge", "data_hora")
        .agg(F.max(answer).alias("best"))
    )
    return best.select(
        "codigo_ibge", "data_hora", *[f"best.{m}" for m in schemas.HOURLY_MEASURES], "best.endpoint", "best.resposta_id",
        (~(F.col("best.filled") & F.col("best.archived"))).alias("provisorio"),
    )
