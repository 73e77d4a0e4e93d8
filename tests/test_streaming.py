"""Streaming medallion: several file arrivals, restarts and stray files give batch results."""

import os

import pytest
from pyspark.sql import functions as F

from garoa.jobs import streams
from garoa.plans import layers
from garoa.sources.tables import raw_daily, raw_hourly
from garoa.streaming import medallion
from tests.oracle import rows


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _as_rows(df):
    cols = [c for c in df.columns if c != "ingested_at"]
    return rows(df.select(*cols).toPandas(), cols)


def test_daily_chain_equals_batch_across_arrivals_and_restarts(spark, sf001, scratch):
    raw = raw_daily(spark, sf001)
    landing = f"{scratch}/landing"
    root = f"{scratch}/tables"
    first = raw.where(F.col("data") < "2025-01-01")
    second = raw.where(F.col("data") >= "2025-01-01")
    _land(first, landing, "date=a")
    medallion.refresh_daily(spark, landing, root)
    # A stray non-Parquet file must be ignored.
    os.makedirs(f"{landing}/date=b", exist_ok=True)
    with open(f"{landing}/date=b/notes.txt", "w") as fh:
        fh.write("not data\n")
    _land(second, landing, "date=b2")
    medallion.refresh_daily(spark, landing, root)
    medallion.refresh_daily(spark, landing, root)  # nothing new: nothing repeated

    layout = medallion.Layout(root)
    shapes = medallion.table_schemas(spark)
    got = medallion.read_table(spark, layout, "gold", "clima_diario_historico", shapes["gold_daily_history"])
    want = layers.gold_daily_history(raw.drop("date").withColumn("date", F.lit(None).cast("string")))
    assert _as_rows(got) == _as_rows(want.select(*got.columns))
    bronze = medallion.read_table(spark, layout, "bronze", "clima_diario", shapes["bronze_daily"])
    assert bronze.count() == raw.count()


def test_hourly_chain_equals_batch(spark, odd, scratch):
    raw = raw_hourly(spark, odd)
    landing = f"{scratch}/landing"
    _land(raw.where(F.col("data_hora") < "2025-06"), landing, "date=2025-05-31")
    _land(raw.where(F.col("data_hora") >= "2025-06"), landing, "date=2025-11-30")
    layout = medallion.refresh_hourly(spark, landing, f"{scratch}/tables")
    shapes = medallion.table_schemas(spark)
    got = medallion.read_table(spark, layout, "gold", "clima_horario_analitico", shapes["gold_hourly"])
    want = layers.gold_hourly(raw).select(*got.columns)
    assert _as_rows(got) == _as_rows(want)


def test_bronze_text_rendering(spark):
    df = spark.createDataFrame(
        [("2024-03-01", 61.0, 27.4, -23.5, 0.0, 0.0001, 123456789.0, 3500008, " São  Paulo ")],
        "data string, a double, b double, c double, d double, e double, f double, codigo_ibge bigint, nome string",
    )
    from garoa.functions.text import as_text

    out = df.select(
        *[as_text(c, df.schema[c].dataType).alias(c) for c in df.columns]
    ).first()
    assert out["a"] == "61.0" and out["b"] == "27.4" and out["c"] == "-23.5" and out["d"] == "0.0"
    assert out["e"] == "0.0001" and out["f"] == "123456789.0"
    assert out["codigo_ibge"] == "3500008" and out["nome"] == " São  Paulo "


def test_batch_gold_tables_are_replaced_and_registered(spark, data_root):
    from garoa.jobs import streams

    for _ in range(2):
        stored = streams.gold_trends(spark, f"{data_root}/sf0.001").count()
    assert stored and spark.table("garoa.gold_clima_tendencias").count() == stored
    tags = spark.sql("SHOW TBLPROPERTIES garoa.gold_clima_tendencias").where("key = 'quality'").collect()
    assert [t.value for t in tags] == ["gold"]
    assert spark.catalog.getTable("garoa.gold_clima_tendencias").description


def test_a_job_started_again_on_its_root_reads_no_file_twice(spark, tmp_path):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    first = streams.silver_daily(spark, folder, str(tmp_path)).count()
    assert first > 0
    assert streams.silver_daily(spark, folder, str(tmp_path)).count() == first


def test_tables_landed_as_folders_of_files_are_streamed_whole(spark, sf001, tmp_path):
    days, hours = raw_daily(spark, sf001).limit(300), raw_hourly(spark, sf001).limit(500)
    days.repartition(2).write.parquet(f"{tmp_path}/clima_diario_bruto.parquet")
    hours.repartition(3).write.parquet(f"{tmp_path}/clima_horario_bruto.parquet")
    counts = {(r.camada, r.tabela): r.linhas for r in streams.refresh_batch_tables(spark, str(tmp_path)).collect()}
    assert counts["bronze", "clima_diario"] == counts["gold", "clima_tendencias"] == 300
    assert counts["bronze", "clima_horario"] == counts["gold", "clima_horario_analitico"] == 500


def test_a_full_rebuild_writes_hourly_analytics_in_one_pass(spark, sf001, tmp_path):
    """Silver already holds its rows by month, so they are neither moved nor sorted again."""
    layout = medallion.Layout(str(tmp_path))
    own = {name: spark.conf.get(name) for name in medallion.REBUILD_SETTINGS}
    raw = raw_hourly(spark, sf001)
    medallion.rebuild_everything(spark, raw_daily(spark, sf001), raw, layout, "garoa_rebuilt")
    assert own == {name: spark.conf.get(name) for name in own}

    shapes = medallion.table_schemas(spark)
    spark.sparkContext.setJobGroup("one-pass", "hourly analytics from gathered rows")
    medallion.rebuild_gold_hourly(spark, layout, shapes, gathered=True)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    assert [len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup("one-pass")] == [1]
    got = medallion.read_table(spark, layout, "gold", "clima_horario_analitico", shapes["gold_hourly"])
    assert _as_rows(got) == _as_rows(layers.gold_hourly(raw).select(*got.columns))


def test_a_failed_rebuild_raises_and_leaves_the_session_as_it_was(spark, sf001, tmp_path):
    own = {name: spark.conf.get(name) for name in medallion.REBUILD_SETTINGS}
    broken = raw_hourly(spark, sf001).withColumn("municipio", F.raise_error(F.lit("made up for the test")).cast("string"))
    with pytest.raises(Exception, match="made up for the test"):
        medallion.rebuild_everything(
            spark, raw_daily(spark, sf001), broken, medallion.Layout(str(tmp_path)), "garoa_never_registered"
        )
    assert own == {name: spark.conf.get(name) for name in own}
    assert not spark.catalog.databaseExists("garoa_never_registered")
