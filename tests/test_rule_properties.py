"""Class and period rules against a plain-Python version on generated values."""

from hypothesis import given, settings
from hypothesis import strategies as st

from garoa.functions import day_period, rain_class, temp_class_daily, temp_class_hourly


def _rain(v):
    if v is None:
        return None
    return "baixa" if v <= 5 else "moderada" if v <= 20 else "alta"


def _temp(v, cold, mild, hot):
    if v is None:
        return None
    if v < cold:
        return "frio"
    if v <= mild:
        return "agradavel"
    if v <= hot:
        return "quente"
    return "muito_quente"


def _period(h):
    if h is not None and 5 <= h <= 11:
        return "manha"
    if h is not None and 12 <= h <= 17:
        return "tarde"
    if h is not None and 18 <= h <= 23:
        return "noite"
    return "madrugada"


EDGES = [0.0, 5.0, 20.0, 15.0, 18.0, 25.0, 30.0, 32.0, 35.0]
values = st.lists(
    st.one_of(st.none(), st.sampled_from(EDGES), st.floats(-60, 80, allow_nan=False).map(lambda x: round(x, 2))),
    min_size=1,
    max_size=60,
)


@settings(max_examples=5, deadline=None)
@given(values, st.lists(st.one_of(st.none(), st.integers(0, 23)), min_size=1, max_size=30))
def test_rules_match_plain_python(spark, vs, hours):
    df = spark.createDataFrame([(v,) for v in vs], "v double")
    got = df.select(rain_class("v"), temp_class_daily("v"), temp_class_hourly("v")).collect()
    for v, (r, d, h) in zip(vs, got):
        assert r == _rain(v)
        assert d == _temp(v, 18, 30, 35)
        assert h == _temp(v, 15, 25, 32)
    hf = spark.createDataFrame([(h,) for h in hours], "h int")
    assert [r[0] for r in hf.select(day_period("h")).collect()] == [_period(h) for h in hours]
