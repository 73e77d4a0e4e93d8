"""Collector behaviour with an invented transport: retries, fallback, failures, landing."""

import json

import pytest
from pyspark.sql import functions as F

from garoa import schemas
from garoa.jobs import collection
from garoa.plans import collect, outcomes, requests
from garoa.sources import fetch as fetching
from garoa.sources import payloads, raw_files


def _daily_body(day, **over):
    arrays = {name: [1.0] for name in schemas.DAILY_API_NAMES}
    arrays.update(over)
    return json.dumps({"daily": {"time": [day], **arrays}})


def _hourly_body(times, temp=20.0):
    n = len(times)
    return json.dumps({"hourly": {"time": times, "temperature_2m": [temp] * n,
                                  "relative_humidity_2m": [80] * n, "precipitation": [0.0] * n,
                                  "wind_speed_10m": [3.5] * n}})


class ScriptedTransport:
    """Invented service answers per (latitude, endpoint), consumed in order."""

    def __init__(self, script):
        self.script = script

    def __call__(self, url, params, timeout):
        endpoint = "forecast" if "past_days" in params else "archive"
        key = (params["latitude"], endpoint)
        answers = self.script.get(key, [])
        calls = self.calls.setdefault(key, 0)
        self.calls[key] = calls + 1
        if calls < len(answers):
            return answers[calls]
        return answers[-1] if answers else (None, None, "no answer")

    calls: dict


def _transport(script):
    t = ScriptedTransport(script)
    t.calls = {}
    return t


def _requests(spark, lats, day="2024-03-01"):
    return spark.createDataFrame(
        [(i + 1, lat, -48.0, day) for i, lat in enumerate(lats)],
        "codigo_ibge bigint, latitude double, longitude double, data_pedida string",
    ).coalesce(1)


def test_daily_retries_with_linear_waits(spark):
    script = {(-1.0, "archive"): [(502, "<html>bad gateway</html>", None),
                                   (429, '{"error": true}', None),
                                   (200, _daily_body("2024-03-01"), None)]}
    log = fetching.fetch(_requests(spark, [-1.0]), "diario", fetching.DAILY, 2024030201,
                         transport=_transport(script), sleep=lambda s: None).collect()
    assert [r.tentativa for r in log] == [1, 2, 3]
    assert [r.status_http for r in log] == [502, 429, 200]


def test_one_failing_city_keeps_the_others(spark):
    script = {
        (-1.0, "archive"): [(200, _daily_body("2024-03-01"), None)],
        (-2.0, "archive"): [(None, None, "Timeout: read timed out")],
        (-3.0, "archive"): [(200, _daily_body("2024-03-01"), None)],
    }
    log = fetching.fetch(_requests(spark, [-1.0, -2.0, -3.0]), "diario", fetching.DAILY, 2024030201,
                         transport=_transport(script), sleep=lambda s: None)
    assert log.where(F.col("codigo_ibge") == 2).count() == 5
    locs = spark.createDataFrame([(i, f"c{i}", "Pará", -float(i), -48.0) for i in (1, 2, 3)], schemas.LOCATIONS)
    rows = payloads.raw_daily_from_responses(log, locs)
    assert rows.count() == 2
    result = outcomes.split_failures(outcomes.classify_responses(log)).first()
    assert (result.pedidos, result.falhas, result.vazios) == (3, 1, 0)


def test_hourly_fallback_keeps_only_requested_day(spark):
    day = "2024-03-01"
    times = [f"{d}T{h:02d}:00" for d in ("2024-02-29", day, "2024-03-02") for h in range(24)]
    script = {
        (-1.0, "archive"): [(400, '{"error": true, "reason": "out of range"}', None)],
        (-1.0, "forecast"): [(200, _hourly_body(times), None)],
        (-2.0, "archive"): [(200, _hourly_body([f"{day}T{h:02d}:00" for h in range(24)], None), None)],
        (-3.0, "archive"): [(None, None, "ReadTimeout: timed out")],
    }
    log = fetching.fetch(_requests(spark, [-1.0, -2.0, -3.0]), "horario", fetching.HOURLY, 2024030201,
                         transport=_transport(script), sleep=lambda s: None)
    by = {r.codigo_ibge: r for r in outcomes.classify_responses(log).collect()}
    assert by[1].used_forecast and by[1].outcome == "ok"
    assert not by[2].used_forecast and by[2].outcome == "ok"
    assert not by[3].used_forecast and by[3].outcome == "failed"
    locs = spark.createDataFrame([(i, f"c{i}", "Pará", -float(i), -48.0) for i in (1, 2, 3)], schemas.LOCATIONS)
    rows = payloads.raw_hourly_from_responses(log, locs)
    assert rows.where(F.col("codigo_ibge") == 1).count() == 24
    assert rows.where(F.col("codigo_ibge") == 1).where(~F.col("data_hora").startswith(day)).count() == 0
    silver_zero = rows.where(F.col("codigo_ibge") == 2)
    assert silver_zero.count() == 24 and silver_zero.where(F.col("temperatura_c").isNull()).count() == 24


def test_unequal_arrays_are_failures_without_rows(spark):
    body = json.dumps({"daily": {"time": ["2024-03-01", "2024-03-02"], "temperature_2m_max": [1.0]}})
    script = {(-1.0, "archive"): [(200, body, None)]}
    log = fetching.fetch(_requests(spark, [-1.0]), "diario", fetching.DAILY, 1,
                         transport=_transport(script), sleep=lambda s: None)
    locs = spark.createDataFrame([(1, "c", "Pará", -1.0, -48.0)], schemas.LOCATIONS)
    assert payloads.raw_daily_from_responses(log, locs).count() == 0
    assert outcomes.classify_responses(log).first().outcome == "malformed"


def test_pending_dates_rules(spark):
    def pending(markers):
        ledger = spark.createDataFrame([("diario", m) for m in markers], schemas.LEDGER)
        return sorted(str(r.data) for r in requests.pending_dates(ledger, "2024-03-10", ("diario",)).collect())

    assert pending([]) == ["2024-03-09"]
    assert pending(["bad"]) == ["2024-03-09"]
    assert pending(["2024-03-06"]) == ["2024-03-07", "2024-03-08", "2024-03-09"]
    assert pending(["2024-03-09"]) == []
    assert pending(["2024-03-12"]) == []


def test_reversed_range_is_empty(spark):
    locs = spark.createDataFrame([(1, "c", "Pará", -1.0, -48.0)], schemas.LOCATIONS)
    assert requests.request_grid(locs, "2024-03-05", "2024-03-01").count() == 0
    assert requests.request_grid(locs, "2024-03-01", "2024-03-03").count() == 6


def test_collect_incremental_lands_days_and_advances_ledger(spark, scratch):
    locs = spark.createDataFrame([(1, "c1", "Pará", -1.0, -48.0), (2, "c2", "Pará", -2.0, -48.0)], schemas.LOCATIONS)
    ledger_path = f"{scratch}/ledger"
    spark.createDataFrame([("diario", "2024-03-07"), ("horario", "2024-03-08")], schemas.LEDGER).write.parquet(ledger_path)
    day_bodies = {d: _daily_body(d) for d in ("2024-03-08", "2024-03-09")}

    class Service:
        def __call__(self, url, params, timeout):
            if "daily" in params:
                return 200, day_bodies[params["start_date"]], None
            day = params["start_date"]
            return 200, _hourly_body([f"{day}T{h:02d}:00" for h in range(24)]), None

    summary = collect.collect_incremental(
        spark, locs, ledger_path, f"{scratch}/raw", f"{scratch}/log", "2024-03-10",
        transport=Service(), sleep=lambda s: None,
    )
    assert summary.where(F.col("falhas") > 0).count() == 0
    daily = raw_files.read_raw(spark, f"{scratch}/raw/diario", schemas.RAW_DAILY)
    assert sorted(r.date for r in daily.select("date").distinct().collect()) == ["2024-03-08", "2024-03-09"]
    hourly = raw_files.read_raw(spark, f"{scratch}/raw/horario", schemas.RAW_HOURLY)
    assert hourly.count() == 2 * 24
    ledger = spark.read.parquet(ledger_path)
    assert sorted(tuple(r) for r in ledger.collect()) == [
        ("diario", "2024-03-07"), ("diario", "2024-03-09"), ("horario", "2024-03-08"), ("horario", "2024-03-09")]


def test_republish_replaces_only_given_days(spark, scratch):
    root = f"{scratch}/raw"
    def rows(day, n):
        return [
            tuple({**{c: None for c in schemas.RAW_DAILY.names}, "data": day, "codigo_ibge": i, "date": day}[c]
                  for c in schemas.RAW_DAILY.names)
            for i in range(n)
        ]
    first = spark.createDataFrame(rows("2024-03-01", 3) + rows("2024-03-02", 3), schemas.RAW_DAILY)
    raw_files.publish_raw(first, root, schemas.RAW_DAILY)
    again = spark.createDataFrame(rows("2024-03-02", 1), schemas.RAW_DAILY)
    raw_files.publish_raw(again, root, schemas.RAW_DAILY)
    raw_files.publish_raw(again, root, schemas.RAW_DAILY)
    back = raw_files.read_raw(spark, root, schemas.RAW_DAILY)
    counts = {r.date: r["count"] for r in back.groupBy("date").count().collect()}
    assert counts == {"2024-03-01": 3, "2024-03-02": 1}
    assert raw_files.publish_raw(spark.createDataFrame([], schemas.RAW_DAILY), f"{scratch}/none", schemas.RAW_DAILY) is False


def test_missing_location_list_is_an_error(spark, scratch):
    import pytest

    with pytest.raises(FileNotFoundError):
        raw_files.scan_locations(spark, f"{scratch}/absent.csv")


def test_in_flight_requests_give_the_same_log(spark):
    script = {(-float(i), "archive"): [(503, "<html>busy</html>", None), (200, _daily_body("2024-03-01"), None)]
              for i in range(1, 7)}
    reqs = _requests(spark, [-float(i) for i in range(1, 7)])
    one = fetching.fetch(reqs, "diario", fetching.DAILY, 7, transport=_transport(script), sleep=lambda s: None)
    many = fetching.fetch(reqs, "diario", fetching.DAILY, 7, transport=_transport(script),
                          sleep=lambda s: None, in_flight=4)
    def key(r):
        return (r.codigo_ibge, r.tentativa, r.status_http, r.resposta_id)

    assert sorted(map(key, one.collect())) == sorted(map(key, many.collect()))


def test_drifted_files_stack_by_name(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    # Invented raw rows: one file stores the weather code as an integer, one lacks snowfall.
    base = {c: [1.5] for c in schemas.DAILY_MEASURES}
    base.update(data=["2024-03-01"], codigo_ibge=[1], nome=["a"], nome_uf=["Pará"], latitude=[-1.0],
                longitude=[-2.0], date=["2024-03-01"])
    as_int = dict(base, codigo_tempo_wmo=pa.array([61], pa.int64()))
    without_snow = {k: v for k, v in base.items() if k != "neve_mm"}
    for name, cols in (("a", as_int), ("b", base), ("c", without_snow)):
        import os

        os.makedirs(f"{scratch}/{name}", exist_ok=True)
        pq.write_table(pa.table(cols), f"{scratch}/{name}/part-0.parquet")
    out = raw_files.read_drifted(spark, [f"{scratch}/{n}" for n in "abc"], schemas.RAW_DAILY)
    assert out.schema == schemas.RAW_DAILY
    got = sorted(((r.codigo_tempo_wmo, -1.0 if r.neve_mm is None else r.neve_mm) for r in out.collect()))
    assert got == [(1.5, -1.0), (1.5, 1.5), (61.0, 1.5)]


def test_collect_backfill_forwards_fetch_options(spark, scratch):
    locs = spark.createDataFrame([(1, "c1", "Pará", -1.0, -48.0)], schemas.LOCATIONS)
    service = fetching.Endpoints(archive="http://archive.invalid/v1", forecast="http://forecast.invalid/v1")
    class Service:
        """Invented service answering every day with full payloads."""

        def __call__(self, url, params, timeout):
            if "daily" in params:
                return 200, _daily_body(params["start_date"]), None
            day = params["start_date"]
            return 200, _hourly_body([f"{day}T{h:02d}:00" for h in range(24)]), None

    summary = collect.collect_backfill(
        spark, locs, "2024-03-01", "2024-03-02", f"{scratch}/raw", f"{scratch}/log", run_id=7,
        transport=Service(), sleep=lambda s: None, endpoints=service, partitions=2, in_flight=2,
    )
    assert summary.count() == 4 and summary.where(F.col("falhas") > 0).count() == 0
    hourly = raw_files.read_raw(spark, f"{scratch}/raw/horario", schemas.RAW_HOURLY)
    assert hourly.count() == 48


def _answers(spark, specs):
    """Invented stored answers from (run, mode, day, body)."""
    rows = [
        dict(resposta_id=n, execucao_id=run, modo=mode, grao="diario", codigo_ibge=1, data_pedida=day,
             endpoint="archive", tentativa=1, status_http=200, corpo=body)
        for n, (run, mode, day, body) in enumerate(specs)
    ]
    schema = schemas.RESPONSES
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def _places(spark):
    place = dict(codigo_ibge=1, nome="Alfa", nome_uf="Acre", latitude=-1.0, longitude=-48.0)
    return spark.createDataFrame([tuple(place.get(c) for c in schemas.LOCATIONS.names)], schemas.LOCATIONS)


def test_unequal_arrays_are_counted_as_failures_beside_the_landed_rows(spark, scratch):
    day = "2024-03-01"
    answers = _answers(spark, [
        (1, "incremental", day, _daily_body(day)),
        (2, "incremental", day, _daily_body(day, rain_sum=[1.0, 2.0])),
    ])
    root = f"{scratch}/landed-with-failures"
    assert [r.resposta_id for r in collection.land_daily(spark, answers, _places(spark), root).collect()] == [0]
    counts = spark.read.parquet(f"{root}/falhas").collect()
    assert {(r.execucao_id, r.pedidos, r.falhas) for r in counts} == {(1, 1, 0), (2, 1, 1)}


def test_ledger_advances_only_after_landing(spark, scratch, monkeypatch):
    answers = _answers(spark, [
        (1, "incremental", "2024-03-01", _daily_body("2024-03-01")),
        (1, "incremental", "2024-03-02", None),
        (2, "backfill", "2024-03-09", _daily_body("2024-03-09")),
    ])
    path = f"{scratch}/ledger-after-landing"
    spark.createDataFrame([("diario", "2024-02-28")], schemas.LEDGER).write.parquet(path)

    def refuse(*_):
        raise OSError("no space")

    with monkeypatch.context() as broken:
        broken.setattr(raw_files, "publish_raw", refuse)
        with pytest.raises(OSError):
            collection.land_runs(spark, answers, _places(spark), f"{scratch}/refused", path)
    assert spark.read.parquet(path).count() == 1
    collection.land_runs(spark, answers, _places(spark), f"{scratch}/landed", path)
    assert sorted(r.last_date for r in spark.read.parquet(path).collect()) == ["2024-02-28", "2024-03-02"]


def test_answers_are_handed_on_in_small_batches(spark, monkeypatch):
    """A task never holds all its answers: it asks for the next few only when the last ones are taken."""
    monkeypatch.setattr(fetching, "IN_HAND", 2)
    sizes = []
    frame = type(spark.range(0))
    real = frame.mapInArrow

    def counted(df, run, *args, **kwargs):
        import pyarrow as pa

        rows = [{"codigo_ibge": i, "latitude": -1.0, "longitude": -48.0, "data_pedida": "2024-03-01"} for i in range(5)]
        sizes.extend(b.num_rows for b in run(iter([pa.RecordBatch.from_pylist(rows)])))
        return real(df, run, *args, **kwargs)

    monkeypatch.setattr(frame, "mapInArrow", counted)
    answer = _transport({(-1.0, "archive"): [(200, _daily_body("2024-03-01"), None)]})
    log = fetching.fetch(_requests(spark, [-1.0] * 5), "diario", fetching.DAILY, 1, transport=answer, sleep=lambda s: None)
    assert sizes == [2, 2, 1]
    assert log.count() == 5
