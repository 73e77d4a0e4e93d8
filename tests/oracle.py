"""Comparing a Spark result with a DuckDB statement over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["municipios", "clima_diario_bruto", "clima_horario_bruto", "respostas_api", "marcador_coleta"]


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return ("~null",)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("~null",)
        return float(v) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (pd.Timestamp, dt.datetime, dt.date)):
        return pd.Timestamp(v).tz_localize(None).isoformat() if pd.Timestamp(v).tzinfo else pd.Timestamp(v).isoformat()
    return v


def _key(v):
    if isinstance(v, float):
        return ("f", round(v, 3))
    if isinstance(v, tuple):
        return tuple(_key(x) for x in v)
    return (type(v).__name__, v)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


class Rows(list):
    """Normalised rows sorted on a rounded key; equality tolerates float rounding."""

    def __eq__(self, other):
        return len(self) == len(other) and all(_close(a, b) for a, b in zip(self, other))

    __hash__ = None


def rows(pdf: pd.DataFrame, columns: list[str]) -> Rows:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return Rows(sorted(out, key=lambda r: repr(_key(r))))


def assert_same(spark_df, folder: str, sql: str, ignore: tuple[str, ...] = ("ingested_at",)) -> None:
    """Multiset equality of the two results on the Spark columns (floats to 6 places)."""
    columns = [c for c in spark_df.columns if c not in ignore]
    left = rows(spark_df.select(*columns).toPandas(), columns)
    right_pdf = duckdb_frame(folder, sql)
    missing = [c for c in columns if c not in right_pdf.columns]
    assert not missing, f"statement lacks columns {missing}"
    right = rows(right_pdf, columns)
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} from the statement"
    for a, b in zip(left, right):
        assert _close(a, b), f"first difference:\n spark {a}\n sql   {b}"
