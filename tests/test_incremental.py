"""Incremental maintenance equals a full rebuild; merges are idempotent; hot keys stay exact."""

import datetime as dt

from pyspark.sql import functions as F

from garoa import schemas
from garoa.operators import dedup, extremes, gold, reports, trends
from garoa.plans import incremental, layers
from garoa.sources.tables import raw_daily
from tests.oracle import rows


def _bag(df):
    cols = [c for c in df.columns if c != "ingested_at"]
    return rows(df.select(*cols).toPandas(), cols)


def test_late_rows_update_equals_rebuild(spark, sf001, scratch):
    raw = raw_daily(spark, sf001)
    # The late rows: one location's last months arrive after everything else.
    late_mask = (F.col("codigo_ibge") == F.lit(3500008)) & (F.col("data") >= "2025-09-15")
    first, late = raw.where(~late_mask), raw.where(late_mask)

    t_path = f"{scratch}/trends"
    h_old, h_new = layers.gold_daily_history(first), layers.gold_daily_history(late)
    incremental.write_table(trends.gold_trends(h_old), t_path)
    incremental.update_trends(spark, t_path, h_old, h_new)
    got = incremental.read_table(spark, t_path, schemas.TRENDS_COLUMNS)
    assert _bag(got) == _bag(trends.gold_trends(layers.gold_daily_history(raw)))

    e_path = f"{scratch}/extremes"
    s_old, s_new = layers.silver_daily(first), layers.silver_daily(late)
    incremental.write_table(extremes.gold_extremes(s_old), e_path, incremental.DAY_PARTITIONS)
    incremental.update_extremes(spark, e_path, s_old.unionByName(s_new), s_new)
    got = incremental.read_table(spark, e_path, schemas.EXTREMES_COLUMNS)
    assert _bag(got) == _bag(extremes.gold_extremes(layers.silver_daily(raw)))


def _silver_rows(spark, specs):
    """Invented silver rows from (codigo_ibge, day, temp_max_c, ingested second)."""
    out = []
    for code, day, tmax, second in specs:
        rec = {c: 0.0 for c in schemas.DAILY_FILLED}
        rec.update(data=day, codigo_ibge=code, municipio=f"C{code}", uf="SP", latitude=-1.0,
                   longitude=-2.0, temp_max_c=tmax, codigo_tempo_wmo=1, ano=day.year,
                   mes=day.month, dia=day.day, ingested_at=dt.datetime(2024, 1, 1, 0, 0, second))
        out.append(tuple(rec[c] for c in schemas.SILVER_DAILY_COLUMNS))
    schema = ("data date, codigo_ibge bigint, municipio string, uf string, latitude double, "
              "longitude double, " + ", ".join(f"{c} double" for c in schemas.DAILY_FILLED)
              + ", codigo_tempo_wmo int, ano int, mes int, dia int, ingested_at timestamp")
    return spark.createDataFrame(out, schema)


def test_extremes_update_leaves_files_of_other_days(spark, scratch):
    days = [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    old = _silver_rows(spark, [(1, days[0], 10.0, 1), (1, days[1], 11.0, 1)])
    late = _silver_rows(spark, [(2, days[1], 30.0, 5)])
    path = f"{scratch}/extremes-by-day"
    incremental.write_table(extremes.gold_extremes(old), path, incremental.DAY_PARTITIONS)
    before = set(spark.read.parquet(path).inputFiles())
    incremental.update_extremes(spark, path, old.unionByName(late), late)
    after = set(spark.read.parquet(path).inputFiles())
    assert {f for f in before if "dia=1/" in f} == before & after != set()
    hottest = incremental.read_table(spark, path, schemas.EXTREMES_COLUMNS).where("tipo_extremo = 'temp_max_maior'")
    assert sorted((r.dia, r.codigo_ibge) for r in hottest.collect()) == [(1, 1), (2, 2)]


def test_merge_is_idempotent_and_keeps_one_row_per_key(spark, scratch):
    d1, d2, d3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 4, 1)
    existing = _silver_rows(spark, [(1, d1, 10.0, 1), (1, d2, 11.0, 1), (2, d3, 12.0, 1)])
    batch = _silver_rows(spark, [(1, d2, 21.0, 5), (1, d2, 22.0, 5), (3, d1, 30.0, 5), (3, d1, 30.0, 5)])
    path = f"{scratch}/silver"
    incremental.write_table(dedup.silver_daily_latest(existing), path)
    incremental.merge_into(spark, path, batch)
    once = incremental.read_table(spark, path, schemas.SILVER_DAILY_COLUMNS)
    by_key = {(r.codigo_ibge, r.data): r.temp_max_c for r in once.collect()}
    assert len(by_key) == once.count() == 4
    assert by_key[(1, d1)] == 10.0 and by_key[(2, d3)] == 12.0 and by_key[(3, d1)] == 30.0
    assert by_key[(1, d2)] in (21.0, 22.0)
    first_result = _bag(once)
    incremental.merge_into(spark, path, batch)
    twice = incremental.read_table(spark, path, schemas.SILVER_DAILY_COLUMNS)
    assert _bag(twice) == first_result


def test_hot_day_and_hot_key_stay_exact(spark):
    # One day holds most rows, with many copies of one location and ties at the top.
    day = dt.date(2024, 3, 1)
    specs = [(1, day, 40.0, 0)] * 3000 + [(i, day, float(i % 30), 0) for i in range(2, 2000)]
    specs += [(7, day, 40.0, 0), (8, day, 39.5, 0), (9, dt.date(2024, 3, 2), 5.0, 0)]
    silver = _silver_rows(spark, specs)
    top = reports.hottest_locations_daily(dedup.silver_daily_latest(silver)).where(F.col("data") == day)
    got = sorted((r.codigo_ibge, r.posicao) for r in top.collect())
    temps = {}
    for code, d, t, _ in specs:
        if d == day:
            temps[code] = t
    want = sorted(
        (c, 1 + sum(1 for v in temps.values() if v > t)) for c, t in temps.items()
        if 1 + sum(1 for v in temps.values() if v > t) <= 5
    )
    assert got == want
    ext = extremes.gold_extremes(silver).where(F.col("tipo_extremo") == "temp_max_maior")
    assert ext.where(F.col("data") == day).count() == 3001


def test_late_rows_across_locations_and_sparse_context(spark, sf001, scratch):
    raw = raw_daily(spark, sf001)
    # Late rows: one location from September, another only from late November,
    # and a third whose earlier history is thinned so the recent cut lacks context.
    late_mask = ((F.col("codigo_ibge") == F.lit(3500008)) & (F.col("data") >= "2025-09-01")) | (
        (F.col("codigo_ibge") == F.lit(1100004)) & (F.col("data") >= "2025-11-25")
    ) | ((F.col("codigo_ibge") == F.lit(2100003)) & (F.col("data") >= "2025-10-10"))
    thinned = (F.col("codigo_ibge") == F.lit(2100003)) & F.col("data").between("2025-06-01", "2025-10-09") & (
        F.dayofmonth(F.col("data").cast("date")) % 5 != 0
    )
    source = raw.where(~thinned)
    first, late = source.where(~late_mask), source.where(late_mask)
    path = f"{scratch}/trends"
    h_old, h_new = layers.gold_daily_history(first), layers.gold_daily_history(late)
    incremental.write_table(trends.gold_trends(h_old), path)
    incremental.update_trends(spark, path, h_old, h_new)
    got = incremental.read_table(spark, path, schemas.TRENDS_COLUMNS)
    assert _bag(got) == _bag(trends.gold_trends(layers.gold_daily_history(source)))


def test_late_rows_without_a_location_are_kept(spark, scratch):
    """Made up for the test: rows whose location is missing form a history of their own."""
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=n) for n in range(100)]
    places = [(code, day, float(n % 17), 1) for code in (None, 5) for n, day in enumerate(days)]
    silver = _silver_rows(spark, places)
    late = F.col("codigo_ibge").isNull() & (F.col("data") >= "2024-03-20") | (F.col("data") == "2024-02-10")
    history = gold.gold_daily_history(silver).withColumn("late", late)
    old, new = (history.where(F.col("late") == late_rows).drop("late") for late_rows in (False, True))
    path = f"{scratch}/placeless"
    incremental.write_table(trends.gold_trends(old), path)
    incremental.update_trends(spark, path, old, new)
    got = incremental.read_table(spark, path, schemas.TRENDS_COLUMNS)
    assert got.count() == 200 and _bag(got) == _bag(trends.gold_trends(history.drop("late")))
