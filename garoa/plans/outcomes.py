"""Outcome of every collection request, and the monitoring built on it.

A request is (execucao_id, grao, codigo_ibge, data_pedida). Its chosen answer
follows the same rules as the raw-row builders, so "ok" here means exactly
"landed at least one row". Requests are small groups (a few attempts each,
bounded by the retry policy), so one grouped aggregate decides them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garoa.functions.calendar import parse_day
from garoa.sources import payloads

REQUEST = ["execucao_id", "grao", "codigo_ibge", "data_pedida"]
FAILED = ["failed", "malformed"]


def _daily_shapes(responses: DataFrame) -> DataFrame:
    shaped = payloads.with_shape(
        responses.where(F.col("grao") == "diario"), "daily", payloads.DAILY_VARIABLES
    )
    chosen = (F.col("status_http") == 200) & F.col("__has_arrays")
    return shaped.withColumn("__priority", F.when(chosen, 1).otherwise(0)).withColumn(
        "__yield", F.col("__n")
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """One outcome per request: 'ok', 'empty', 'malformed' or 'failed', with attempts taken."""
    cols = [*REQUEST, "endpoint", "tentativa", "resposta_id", "__priority", "__malformed", "__yield"]
    shapes = _daily_shapes(responses).select(*cols).unionByName(
        payloads.hourly_shapes(responses).select(*cols)
    )
    best = F.max(
        F.struct("__priority", "tentativa", "resposta_id", "__malformed", "__yield")
    ).alias("b")
    decided = shapes.groupBy(*REQUEST).agg(
        F.count(F.when(F.col("endpoint") == "archive", True)).cast("int").alias("attempts"),
        F.max(F.col("endpoint") == "forecast").alias("used_forecast"),
        best,
    )
    outcome = (
        F.when(F.col("b.__priority") == 0, "failed")
        .when(F.col("b.__malformed"), "malformed")
        .when(F.col("b.__yield") > 0, "ok")
        .otherwise("empty")
    )
    return decided.select(*REQUEST, "attempts", "used_forecast", outcome.alias("outcome"))


def split_failures(outcomes: DataFrame) -> DataFrame:
    """Requests, failures and empty answers per run, grain and requested day."""
    return outcomes.groupBy("execucao_id", "grao", "data_pedida").agg(
        F.count("*").alias("pedidos"),
        F.count(F.when(F.col("outcome").isin(FAILED), True)).alias("falhas"),
        F.count(F.when(F.col("outcome") == "empty", True)).alias("vazios"),
    )


def fallback_rate(outcomes: DataFrame) -> DataFrame:
    """Per requested day: hourly requests, those served by the forecast fallback, failures."""
    hourly = outcomes.where(F.col("grao") == "horario")
    return (
        hourly.groupBy("data_pedida")
        .agg(
            F.count("*").alias("pedidos"),
            F.count(F.when(F.col("used_forecast") & (F.col("outcome") == "ok"), True)).alias(
                "via_forecast"
            ),
            F.count(F.when(F.col("outcome").isin(FAILED), True)).alias("falhas"),
        )
        .withColumn("taxa_forecast", F.col("via_forecast") / F.col("pedidos"))
    )


def dates_to_replay(outcomes: DataFrame) -> DataFrame:
    """Days whose latest run had failures, per grain: they must be collected again in full."""
    per_run = outcomes.groupBy("grao", "data_pedida", "execucao_id").agg(
        F.count(F.when(F.col("outcome").isin(FAILED), True)).alias("falhas")
    )
    latest = per_run.groupBy("grao", "data_pedida").agg(
        F.max(F.struct("execucao_id", "falhas")).alias("l")
    )
    return latest.where(F.col("l.falhas") > 0).select(
        "grao", parse_day("data_pedida").alias("data"), F.col("l.falhas").alias("falhas")
    )
