"""Fetching observations from the weather API on executors, with retries and fallback.

Requests are rows of a DataFrame (location, coordinates, day). They are
spread over tasks and each task walks its rows through the retry policy,
emitting one response-log row per attempt (the layout of the stored response
log). The log is the only side effect: callers store it once and derive raw
rows, failures and fallbacks from the stored copy, so a retried task or a
second action never refetches.

A transport is any callable `(url, params, timeout) -> (status, body, error)`.
The default speaks HTTP; `recorded` replays answers from an earlier response
log through the same state machine (reprocessing, offline runs, tests).
"""

from __future__ import annotations

import datetime as dt
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garoa import schemas

# Executors run this module's request code; shipping it by value means a worker
# needs only pyarrow and xxhash, not this package on its path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VARIABLES = {
    "diario": ("daily", ",".join(schemas.DAILY_API_NAMES)),
    "horario": ("hourly", ",".join(schemas.HOURLY_API_NAMES)),
}

Transport = Callable[[str, dict, float], tuple]

TIMEZONE = "America/Sao_Paulo"

#: Requests that a task holds with their answers at a time; bodies can be long.
IN_HAND = 200

_attempts = pa.schema(
    [("resposta_id", pa.int64()), ("execucao_id", pa.int64()), ("modo", pa.string()), ("grao", pa.string())]
    + [("endpoint", pa.string()), ("codigo_ibge", pa.int64()), ("latitude", pa.float64()), ("longitude", pa.float64())]
    + [("data_pedida", pa.string()), ("tentativa", pa.int32()), ("status_http", pa.int32()), ("erro", pa.string())]
    + [("corpo", pa.string()), ("recebido_em", pa.timestamp("us"))]
)


@dataclass(frozen=True)
class Endpoints:
    """Base URLs of the weather service's historical archive and its forecast.

    Deployments point these at the service they use; the defaults are only role
    names, enough for a replay or an injected client. Live calls refuse them.
    """

    archive: str = "archive"
    forecast: str = "forecast"


@dataclass(frozen=True)
class RetryPolicy:
    """How many attempts a request gets, the waits between them, and the timeout."""

    attempts: int
    waits: tuple[float, ...]
    timeout: float


# Presets: daily archive calls retry with linear waits; hourly archive calls get
# one try before the forecast fallback; backfills retry three times a second apart.
DAILY = RetryPolicy(attempts=5, waits=(5.0, 10.0, 15.0, 20.0), timeout=60.0)
HOURLY = RetryPolicy(attempts=1, waits=(), timeout=30.0)
BACKFILL = RetryPolicy(attempts=3, waits=(1.0, 1.0), timeout=30.0)


def no_wait(seconds: float) -> None:
    """A sleep that returns at once: replays of recorded answers need no pacing."""
    return None


def http_get(url: str, params: dict, timeout: float) -> tuple:
    """GET `url?params`; returns (status, body, None), or (None, None, error text)."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace"), None
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace"), None
    except Exception as err:  # timeouts and connection errors are recorded, not raised
        return None, None, f"{type(err).__name__}: {err}"


def _params(grain: str, lat: float, lon: float, day: str, forecast: bool) -> dict:
    key, names = _VARIABLES[grain]
    params = {"latitude": lat, "longitude": lon, key: names, "timezone": TIMEZONE}
    if forecast:
        params["past_days"] = 1
    else:
        params["start_date"] = day
        params["end_date"] = day
    return params


def _has_hours(body: str | None) -> bool:
    """True when a body's `hourly.time` array is present and non-empty."""
    if not body:
        return False
    try:
        import json

        times = (json.loads(body).get("hourly") or {}).get("time")
    except (ValueError, AttributeError):
        return False
    return isinstance(times, list) and len(times) > 0


def _response_id(*parts) -> int:
    """Deterministic id, so a retried task writes the same ids again."""
    return xxhash.xxh64_intdigest("|".join(str(p) for p in parts)) & 0x7FFFFFFFFFFFFFFF


def _as_list(value) -> list:
    """Recorded answers arrive as a list, an array or null (no recording)."""
    if value is None:
        return []
    return [v for v in value if v is not None]


class _Recorded:
    """Transport replaying the recorded answers of one request, attempt by attempt."""

    def __init__(self, archive, forecast, endpoints: Endpoints):
        self.answers = {endpoints.archive: _as_list(archive), endpoints.forecast: _as_list(forecast)}

    def __call__(self, url: str, params: dict, timeout: float) -> tuple:
        queue = self.answers.get(url, [])
        if not queue:
            return None, None, "ReplayError: no recorded answer"
        answer = queue.pop(0)
        return answer["status_http"], answer["corpo"], answer["erro"]


def _walk(
    row: dict,
    grain: str,
    policy: RetryPolicy,
    transport: Transport,
    sleep: Callable[[float], None],
    run_id: int,
    mode: str,
    endpoints: Endpoints,
) -> Iterator[dict]:
    """All attempts of one request, following the retry policy and the hourly fallback."""
    lat, lon, day = row["latitude"], row["longitude"], row["data_pedida"]

    def attempt(endpoint: str, url: str, n: int, forecast: bool) -> dict:
        status, body, error = transport(url, _params(grain, lat, lon, day, forecast), policy.timeout)
        return {
            "resposta_id": _response_id(run_id, grain, endpoint, row["codigo_ibge"], day, n),
            "execucao_id": run_id,
            "modo": mode,
            "grao": grain,
            "endpoint": endpoint,
            "codigo_ibge": row["codigo_ibge"],
            "latitude": lat,
            "longitude": lon,
            "data_pedida": day,
            "tentativa": n,
            "status_http": status,
            "erro": error,
            "corpo": body,
            "recebido_em": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
        }

    last = None
    for n in range(1, policy.attempts + 1):
        last = attempt("archive", endpoints.archive, n, False)
        yield last
        if last["status_http"] == 200:
            break
        if n < policy.attempts and policy.waits:
            sleep(policy.waits[min(n - 1, len(policy.waits) - 1)])
    if grain == "horario" and last is not None and last["erro"] is None:
        # The archive lags behind: an error status or an answer without hours
        # falls back to the forecast service with one past day. A timeout does not.
        if last["status_http"] != 200 or not _has_hours(last["corpo"]):
            yield attempt("forecast", endpoints.forecast, 1, True)


def fetch(
    requests: DataFrame,
    grain: str,
    policy: RetryPolicy,
    run_id: int,
    mode: str = "incremental",
    transport: Transport | None = None,
    sleep: Callable[[float], None] = time.sleep,
    recorded: DataFrame | None = None,
    partitions: int = 8,
    in_flight: int = 1,
    endpoints: Endpoints = Endpoints(),
) -> DataFrame:
    """Runs every request (codigo_ibge, latitude, longitude, data_pedida) and returns the attempt log.

    Concurrency against the service is `partitions` tasks times `in_flight`
    requests per task (requests wait on the network, so a task can keep several
    open). With `recorded` (a response log), each request replays that log's
    latest run for it.
    """
    reqs = requests.select("codigo_ibge", "latitude", "longitude", F.col("data_pedida").cast("string"))
    replay = recorded is not None
    urls = (endpoints.archive, endpoints.forecast)
    if not replay and transport is None and not all(u.startswith(("http://", "https://")) for u in urls):
        raise ValueError(f"live requests need the service's URLs in `endpoints`, not {urls}")
    if replay:
        reqs = reqs.join(_recorded_answers(recorded, grain), ["codigo_ibge", "data_pedida"], "left")
    reqs = reqs.repartition(partitions)
    live = transport or http_get

    def one(row: dict) -> list[dict]:
        t = _Recorded(row.get("archive"), row.get("forecast"), endpoints) if replay else live
        return list(_walk(row, grain, policy, t, sleep, run_id, mode, endpoints))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=max(1, in_flight)) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, IN_HAND):
                    rows = batch.slice(start, IN_HAND).to_pylist()
                    out = [a for attempts in pool.map(one, rows) for a in attempts]
                    yield pa.RecordBatch.from_pylist(out, schema=_attempts)

    received = F.col("recebido_em").cast("timestamp")
    kind = ", ".join(
        f"{f.name} {'timestamp_ntz' if f.name == 'recebido_em' else f.dataType.simpleString()}" for f in schemas.RESPONSES
    )
    return reqs.mapInArrow(run, kind).withColumn("recebido_em", received)


def _recorded_answers(log: DataFrame, grain: str) -> DataFrame:
    """Per request of a response log, the latest run's answers in attempt order, per endpoint."""
    rows = log.where(F.col("grao") == grain)
    latest = rows.groupBy("codigo_ibge", "data_pedida").agg(F.max("execucao_id").alias("execucao_id"))
    answer = F.struct("tentativa", "status_http", "erro", "corpo")
    per_endpoint = (
        rows.join(latest, ["codigo_ibge", "data_pedida", "execucao_id"], "left_semi")
        .groupBy("codigo_ibge", "data_pedida")
        .agg(
            F.array_sort(F.collect_list(F.when(F.col("endpoint") == "archive", answer))).alias("archive"),
            F.array_sort(F.collect_list(F.when(F.col("endpoint") == "forecast", answer))).alias("forecast"),
        )
    )
    return per_endpoint
