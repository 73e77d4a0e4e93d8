"""Which rows are left when stored collection runs land one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_landings(rows: DataFrame, responses: DataFrame) -> DataFrame:
    """For each landing day, the rows of the last run that has any for it.

    `rows` are raw rows with the `resposta_id` they came from. A later run replaces
    the whole day even if an earlier one had reached more locations; repeated rows
    within the last run stay.
    """
    runs = rows.join(responses.select("resposta_id", "execucao_id"), "resposta_id")
    last = runs.groupBy("date").agg(F.max("execucao_id").alias("execucao_id"))
    return runs.join(last, ["date", "execucao_id"]).select(*rows.columns)
