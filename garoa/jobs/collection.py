"""Jobs over the collector's records: response log, outcomes, ledger and plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from garoa import schemas
from garoa.operators import archive, identity
from garoa.plans import outcomes, requests
from garoa.session import work_dir
from garoa.sources import payloads, raw_files
from garoa.sources.tables import ledger, locations, raw_daily, raw_hourly, responses


def _stage(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    path = work_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def land_daily(spark: SparkSession, answers: DataFrame, places: DataFrame, root: str) -> DataFrame:
    """Lands the daily rows of `answers` under `root/diario`, and each run's failures under `root/falhas`.

    A response with arrays of unequal length gives no rows and counts as a
    failure of its run and day. Returns the rows with the response they came from.
    """
    rows = _stage(spark, payloads.raw_daily_from_responses(answers, places), "rows-daily")
    raw_files.publish_raw(payloads.landed_daily(rows), f"{root}/diario", schemas.RAW_DAILY)
    decided = outcomes.classify_responses(answers.where("grao = 'diario'"))
    outcomes.split_failures(decided).write.parquet(f"{root}/falhas")
    return rows


def land_hourly(spark: SparkSession, answers: DataFrame, places: DataFrame, root: str) -> DataFrame:
    """Lands the hourly rows of `answers` (forecast fallback) under `root/horario`.

    Returns the rows with the response and location they came from; the landed
    folders carry no location id, as the collector lands them.
    """
    rows = _stage(spark, payloads.raw_hourly_from_responses(answers, places), "rows-hourly")
    raw_files.publish_raw(payloads.landed_hourly(rows), f"{root}/horario", schemas.RAW_HOURLY)
    return rows


def land_runs(
    spark: SparkSession, answers: DataFrame, places: DataFrame, root: str, ledger_path: str
) -> None:
    """Lands the incremental runs in `answers`, and only then appends their latest planned days to the ledger."""
    runs = answers.where("modo = 'incremental'")
    land_daily(spark, runs, places, root)
    land_hourly(spark, runs, places, root)
    requests.latest_planned_days(runs).write.mode("append").parquet(ledger_path)


def raw_daily_from_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Stored daily responses turned into raw daily rows and landed in `date=` folders."""
    return land_daily(spark, responses(spark, folder), locations(spark, folder), work_dir(spark, "raw"))


def raw_hourly_from_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Stored hourly responses turned into raw hourly rows (forecast fallback) and landed."""
    return land_hourly(spark, responses(spark, folder), locations(spark, folder), work_dir(spark, "raw"))


def classify_responses(spark: SparkSession, folder: str) -> DataFrame:
    """One outcome per collection request, with the attempts it took."""
    return outcomes.classify_responses(responses(spark, folder))


def split_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Failed and empty requests per run, grain and requested day."""
    return outcomes.split_failures(outcomes.classify_responses(responses(spark, folder)))


def fallback_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of hourly requests served by the forecast fallback."""
    return outcomes.fallback_rate(outcomes.classify_responses(responses(spark, folder)))


def dates_to_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Days per grain whose latest run had failures."""
    return outcomes.dates_to_replay(outcomes.classify_responses(responses(spark, folder)))


def request_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Requests of a collection run over all listed locations (default week, both grains)."""
    return requests.request_grid(locations(spark, folder))


def pending_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Days still to collect per feed, as of the default planning day."""
    return requests.pending_dates(ledger(spark, folder))


def advance_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """A copy of the ledger after landing each incremental run and appending its latest planned day."""
    path = work_dir(spark, "ledger")
    ledger(spark, folder).select(*schemas.LEDGER.names).write.parquet(path)
    land_runs(spark, responses(spark, folder), locations(spark, folder), work_dir(spark, "raw"), path)
    return spark.read.schema(schemas.LEDGER).parquet(path)


def requests_to_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Pending requests not yet answered usefully."""
    return requests.requests_to_fetch(
        locations(spark, folder),
        ledger(spark, folder),
        outcomes.classify_responses(responses(spark, folder)),
    )


def archive_lag_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection run, how many days the archive service was behind."""
    return archive.archive_lag(responses(spark, folder))


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Mean error of forecast hours against later archive values, by days ahead."""
    return archive.forecast_accuracy(responses(spark, folder))


def hourly_best_answers(spark: SparkSession, folder: str) -> DataFrame:
    """One best series per location from all stored hourly answers."""
    return archive.best_answers(responses(spark, folder))


def landing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Location-days that were answered usefully but are missing from the raw tables."""
    return identity.landing_audit(
        outcomes.classify_responses(responses(spark, folder)),
        locations(spark, folder),
        raw_daily(spark, folder),
        raw_hourly(spark, folder),
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB dialect) over the landed tables, stating what each job
# returns.
# ---------------------------------------------------------------------------

def _arrays_sql(member: str, variables: list[str]) -> str:
    def arr(name: str, typ: str) -> str:
        return (
            f"CASE WHEN json_valid(corpo) THEN "
            f"try_cast(json_extract(corpo, '$.{member}.{name}') AS {typ}[]) END AS a_{name}"
        )

    return ", ".join([arr("time", "VARCHAR")] + [arr(v, "DOUBLE") for v in variables])


def _shape_sql(variables: list[str]) -> str:
    names = ["time", *variables]
    lens = ", ".join(f"len(a_{n})" for n in names)
    return (
        f"list_filter([{lens}], lambda x: x IS NOT NULL) AS lens"
    )


_DAILY_VARS = list(schemas.DAILY_API_NAMES)
_HOURLY_VARS = list(schemas.HOURLY_API_NAMES)

_DAILY_PARSED_SQL = f"""
SELECT *, len(lens) > 0 AS has_arrays, len(list_distinct(lens)) > 1 AS malformed,
       CASE WHEN len(list_distinct(lens)) > 1 THEN 0 ELSE coalesce(list_max(lens), 0) END AS n
FROM (SELECT *, {_shape_sql(_DAILY_VARS)}
      FROM (SELECT *, {_arrays_sql('daily', _DAILY_VARS)} FROM respostas_api WHERE grao = 'diario'))
"""

_HOURLY_PARSED_SQL = f"""
SELECT *,
  CASE WHEN endpoint = 'archive' AND status_http = 200 AND coalesce(len(a_time) > 0, false) THEN 2
       WHEN endpoint = 'forecast' AND status_http = 200 THEN 1 ELSE 0 END AS priority,
  CASE WHEN malformed THEN 0 WHEN endpoint = 'archive' THEN n
       ELSE coalesce(len(list_filter(a_time, lambda t: starts_with(t, data_pedida))), 0) END AS yielded
FROM (
  SELECT *, len(lens) > 0 AS has_arrays, len(list_distinct(lens)) > 1 AS malformed,
         CASE WHEN len(list_distinct(lens)) > 1 THEN 0 ELSE coalesce(list_max(lens), 0) END AS n
  FROM (SELECT *, {_shape_sql(_HOURLY_VARS)}
        FROM (SELECT *, {_arrays_sql('hourly', _HOURLY_VARS)} FROM respostas_api WHERE grao = 'horario'))
)
"""

RAW_DAILY_FROM_RESPONSES_SQL = f"""
WITH p AS (SELECT * FROM ({_DAILY_PARSED_SQL}) WHERE status_http = 200 AND has_arrays AND NOT malformed),
e AS (SELECT *, unnest(range(n)) + 1 AS i FROM p)
SELECT e.resposta_id, a_time[i] AS data,
  {", ".join(f"a_{api}[i] AS {col}" if col != "codigo_tempo_wmo" else f"CAST(trunc(a_{api}[i]) AS INTEGER) AS {col}" for api, col in schemas.DAILY_API_NAMES.items())},
  e.codigo_ibge, m.nome, m.nome_uf, m.latitude, m.longitude, e.data_pedida AS date
FROM e JOIN municipios m ON m.codigo_ibge = e.codigo_ibge
"""

_HOURLY_CHOSEN_SQL = f"""
WITH p AS ({_HOURLY_PARSED_SQL}),
c AS (
  SELECT execucao_id, codigo_ibge, data_pedida,
         arg_max(resposta_id, (priority, tentativa, resposta_id)) AS rid,
         max(priority) AS pr
  FROM p GROUP BY ALL
)
SELECT p.* FROM p JOIN c ON p.resposta_id = c.rid WHERE c.pr > 0
"""

RAW_HOURLY_FROM_RESPONSES_SQL = f"""
WITH ch AS ({_HOURLY_CHOSEN_SQL}),
e AS (SELECT *, unnest(range(n)) + 1 AS i FROM ch WHERE NOT malformed)
SELECT e.resposta_id, e.codigo_ibge, e.endpoint, a_time[i] AS data_hora,
       m.nome AS municipio, m.nome_uf AS uf, m.latitude, m.longitude,
       {", ".join(f"a_{api}[i] AS {col}" for api, col in schemas.HOURLY_API_NAMES.items())},
       e.data_pedida AS date
FROM e JOIN municipios m ON m.codigo_ibge = e.codigo_ibge
WHERE e.endpoint = 'archive' OR starts_with(a_time[i], e.data_pedida)
"""

CLASSIFY_RESPONSES_SQL = f"""
WITH s AS (
  SELECT execucao_id, grao, codigo_ibge, data_pedida, endpoint, tentativa, resposta_id,
         CASE WHEN status_http = 200 AND has_arrays THEN 1 ELSE 0 END AS priority,
         malformed, n AS yielded
  FROM ({_DAILY_PARSED_SQL})
  UNION ALL
  SELECT execucao_id, grao, codigo_ibge, data_pedida, endpoint, tentativa, resposta_id,
         priority, malformed, yielded
  FROM ({_HOURLY_PARSED_SQL})
),
d AS (
  SELECT execucao_id, grao, codigo_ibge, data_pedida,
         CAST(count(*) FILTER (WHERE endpoint = 'archive') AS INTEGER) AS attempts,
         bool_or(endpoint = 'forecast') AS used_forecast,
         max(priority) AS pr,
         arg_max(malformed, (priority, tentativa, resposta_id)) AS mal,
         arg_max(yielded, (priority, tentativa, resposta_id)) AS y
  FROM s GROUP BY ALL
)
SELECT execucao_id, grao, codigo_ibge, data_pedida, attempts, used_forecast,
       CASE WHEN pr = 0 THEN 'failed' WHEN mal THEN 'malformed' WHEN y > 0 THEN 'ok'
            ELSE 'empty' END AS outcome
FROM d
"""

SPLIT_FAILURES_SQL = f"""
SELECT execucao_id, grao, data_pedida, count(*) AS pedidos,
       count(*) FILTER (WHERE outcome IN ('failed', 'malformed')) AS falhas,
       count(*) FILTER (WHERE outcome = 'empty') AS vazios
FROM ({CLASSIFY_RESPONSES_SQL}) GROUP BY ALL
"""

FALLBACK_RATE_SQL = f"""
SELECT data_pedida, count(*) AS pedidos,
       count(*) FILTER (WHERE used_forecast AND outcome = 'ok') AS via_forecast,
       count(*) FILTER (WHERE outcome IN ('failed', 'malformed')) AS falhas,
       count(*) FILTER (WHERE used_forecast AND outcome = 'ok') / count(*) AS taxa_forecast
FROM ({CLASSIFY_RESPONSES_SQL}) WHERE grao = 'horario' GROUP BY ALL
"""

DATES_TO_REPLAY_SQL = f"""
WITH c AS ({CLASSIFY_RESPONSES_SQL}),
l AS (SELECT grao, data_pedida, max(execucao_id) AS ex FROM c GROUP BY ALL)
SELECT l.grao, CAST(l.data_pedida AS DATE) AS data, count(*) AS falhas
FROM l JOIN c ON c.grao = l.grao AND c.data_pedida = l.data_pedida AND c.execucao_id = l.ex
WHERE c.outcome IN ('failed', 'malformed')
GROUP BY ALL
"""

REQUEST_GRID_SQL = """
SELECT codigo_ibge, CAST(d AS DATE) AS data, g AS grao, latitude, longitude
FROM municipios,
     unnest(generate_series(DATE '2025-11-08', DATE '2025-11-14', INTERVAL 1 DAY)) AS t(d),
     unnest(['diario', 'horario']) AS u(g)
"""

_PENDING_RANGES_SQL = """
WITH v AS (
  SELECT feed, max(CAST(last_date AS DATE)) AS marker FROM marcador_coleta
  WHERE regexp_full_match(last_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_cast(last_date AS DATE) IS NOT NULL
  GROUP BY feed
),
f AS (SELECT unnest(['diario', 'horario']) AS feed)
SELECT f.feed, coalesce(v.marker + 1, DATE '2025-11-30') AS inicio, DATE '2025-11-30' AS fim
FROM f LEFT JOIN v USING (feed)
"""

PENDING_DATES_SQL = f"""
SELECT feed, CAST(unnest(generate_series(inicio, fim, INTERVAL 1 DAY)) AS DATE) AS data
FROM ({_PENDING_RANGES_SQL}) WHERE inicio <= fim
"""

ADVANCE_LEDGER_SQL = """
SELECT feed, last_date FROM marcador_coleta
UNION ALL
SELECT grao AS feed, max(data_pedida) AS last_date FROM respostas_api
WHERE modo = 'incremental' GROUP BY execucao_id, grao
"""

REQUESTS_TO_FETCH_SQL = f"""
WITH p AS ({PENDING_DATES_SQL}),
g AS (SELECT p.feed AS grao, m.codigo_ibge, p.data FROM p, municipios m),
a AS (SELECT DISTINCT grao, codigo_ibge, CAST(data_pedida AS DATE) AS data
      FROM ({CLASSIFY_RESPONSES_SQL}) WHERE outcome IN ('ok', 'empty'))
SELECT * FROM g WHERE NOT EXISTS (
  SELECT 1 FROM a WHERE a.grao = g.grao AND a.codigo_ibge = g.codigo_ibge AND a.data = g.data)
"""

_ANY_MEASURE_SQL = " OR ".join(f"coalesce(len(list_filter(a_{v}, lambda x: x IS NOT NULL)) > 0, false)" for v in _HOURLY_VARS)

ARCHIVE_LAG_DAYS_SQL = f"""
WITH d AS (
  SELECT codigo_ibge, recebido_em, try_cast(data_pedida AS DATE) AS dia FROM ({_HOURLY_PARSED_SQL})
  WHERE endpoint = 'archive' AND status_http = 200 AND NOT malformed AND ({_ANY_MEASURE_SQL})
    AND regexp_full_match(data_pedida, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
),
r AS (
  SELECT execucao_id, max(recebido_em) AS fim, count(DISTINCT codigo_ibge) AS locais,
         CAST(make_timestamp(epoch_us(min(recebido_em))) - INTERVAL 3 HOUR AS DATE) AS dia_execucao
  FROM respostas_api WHERE grao = 'horario' GROUP BY execucao_id
),
q AS (SELECT DISTINCT execucao_id, codigo_ibge FROM respostas_api WHERE grao = 'horario'),
l AS (
  SELECT execucao_id, codigo_ibge, max(d.dia) AS dia
  FROM r JOIN q USING (execucao_id) JOIN d USING (codigo_ibge) WHERE d.recebido_em <= r.fim GROUP BY ALL
)
SELECT execucao_id, dia_execucao, locais,
       (SELECT max(dia) FROM d WHERE d.recebido_em <= r.fim) AS ultimo_dia,
       dia_execucao - (SELECT max(dia) FROM d WHERE d.recebido_em <= r.fim) AS dias_atraso,
       (SELECT avg(r.dia_execucao - l.dia) FROM l WHERE l.execucao_id = r.execucao_id) AS atraso_medio
FROM r
"""

_HOURLY_POSITIONS_SQL = f"""
SELECT * EXCLUDE (i), a_time[i] AS data_hora, {", ".join(f"a_{api}[i] AS {col}" for api, col in schemas.HOURLY_API_NAMES.items())}
FROM (SELECT *, unnest(range(n)) + 1 AS i FROM ({_HOURLY_PARSED_SQL}) WHERE status_http = 200 AND NOT malformed)
"""

FORECAST_ACCURACY_SQL = f"""
WITH p AS (SELECT * FROM ({_HOURLY_POSITIONS_SQL}) WHERE temperatura_c IS NOT NULL AND precipitacao_mm IS NOT NULL),
a AS (
  SELECT codigo_ibge, data_hora, arg_max(temperatura_c, (recebido_em, resposta_id)) AS t,
         arg_max(precipitacao_mm, (recebido_em, resposta_id)) AS c
  FROM p WHERE endpoint = 'archive' GROUP BY ALL
)
SELECT CAST(left(data_hora, 10) AS DATE) - CAST(make_timestamp(epoch_us(recebido_em)) - INTERVAL 3 HOUR AS DATE) AS horizonte,
       count(*) AS horas, avg(temperatura_c) AS temp_prevista, avg(t) AS temp_arquivo, avg(abs(temperatura_c - t)) AS temp_erro_abs,
       avg(precipitacao_mm) AS chuva_prevista, avg(c) AS chuva_arquivo, avg(abs(precipitacao_mm - c)) AS chuva_erro_abs
FROM p JOIN a USING (codigo_ibge, data_hora) WHERE endpoint = 'forecast' GROUP BY 1
"""

HOURLY_BEST_ANSWERS_SQL = f"""
SELECT codigo_ibge, data_hora, {", ".join(schemas.HOURLY_MEASURES)}, endpoint, resposta_id,
       NOT (endpoint = 'archive' AND coalesce({", ".join(schemas.HOURLY_MEASURES)}) IS NOT NULL) AS provisorio
FROM ({_HOURLY_POSITIONS_SQL}) WHERE starts_with(data_hora, data_pedida)
QUALIFY row_number() OVER (
  PARTITION BY codigo_ibge, data_hora
  ORDER BY coalesce({", ".join(schemas.HOURLY_MEASURES)}) IS NOT NULL DESC, endpoint, recebido_em DESC, resposta_id DESC) = 1
"""

LANDING_AUDIT_SQL = f"""
WITH a AS (
  SELECT grao, codigo_ibge, data_pedida, max(execucao_id) AS ultima_execucao
  FROM ({CLASSIFY_RESPONSES_SQL}) WHERE outcome = 'ok' GROUP BY ALL
)
SELECT * FROM a WHERE grao = 'diario' AND NOT EXISTS (
  SELECT 1 FROM clima_diario_bruto d WHERE d.codigo_ibge = a.codigo_ibge AND d.date = a.data_pedida)
UNION ALL
SELECT * FROM a WHERE grao = 'horario' AND NOT EXISTS (
  SELECT 1 FROM clima_horario_bruto h JOIN municipios m ON h.municipio = m.nome AND h.uf IS NOT DISTINCT FROM m.nome_uf
  WHERE m.codigo_ibge = a.codigo_ibge AND h.date = a.data_pedida)
"""
