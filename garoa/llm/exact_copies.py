"""Exact duplicates, with very common texts split off from the shuffle.

A frequent-items sketch (the Misra-Gries family: a fixed set of counters that are
decremented together when they run out) names the digests that may be common.
Their groups are counted exactly, and the few winners are broadcast, so copies
of a common text are decided where they are read. All other digests meet in an
ordinary shuffle, where no group can be large any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garoa.llm import corpus

#: Counters of the sketch: it finds every text that makes up more than about 1/1,000 of the rows.
COUNTERS = 1024
#: Partial sketches are merged in so many groups before the last merge.
MERGE_GROUPS = 64


def common_digests(rows: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most `counters` digests, among them each that is common in column `digest`."""
    merged = (
        rows.groupBy(F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("part"))
        .agg(F.expr(f"approx_top_k_accumulate(digest, {counters})").alias("sketch"))
        # A key, because a combined sketch can't start from tasks without rows.
        .groupBy(F.lit("all"))
        .agg(F.expr(f"approx_top_k_combine(sketch, {counters})").alias("sketch"))
    )
    return merged.select(F.expr(f"inline(approx_top_k_estimate(sketch, {counters}))")).select(
        F.col("item").alias("digest")
    )


def mark_exact_copies(docs: DataFrame, carry: bool = False, counters: int = COUNTERS) -> DataFrame:
    """One row per document: the row of its group that stays, and whether it is this one.

    Texts are equal when they are identical after lower-casing A-Z. The largest
    `doc_id` stays; of rows that repeat that id too, exactly one does. Null texts
    count as empty, and a null id is smaller than any other. Columns besides
    `doc_id` and `text` do not matter; `carry` returns them all in the struct
    `row`. An empty table gives an empty result.
    """
    digest = F.sha2(corpus.lower_ascii(F.col("text")).cast("binary"), 256)
    rows = docs.select(
        "doc_id",
        digest.alias("digest"),
        F.monotonically_increasing_id().alias("at"),
        *[corpus.whole_row(docs).alias("row")] * carry,
    )
    rows = corpus.settle(rows, "digests")
    group = [
        F.max(F.struct("doc_id", "at")).alias("stays"),
        F.count(F.lit(1)).alias("group_size"),
    ]
    keys = rows.select("digest", "doc_id", "at")
    candidates = F.broadcast(common_digests(rows, counters))
    winners = keys.join(candidates, "digest", "left_semi").groupBy("digest").agg(*group)
    winners = F.broadcast(corpus.settle(winners.where("group_size > 1"), "common"))

    common = rows.join(winners, "digest")
    others = rows.join(winners, "digest", "left_anti")
    groups = keys.join(winners, "digest", "left_anti").groupBy("digest").agg(*group)
    return common.unionByName(others.join(groups, "digest")).select(
        "doc_id",
        F.col("stays.doc_id").alias("keep_id"),
        "group_size",
        (F.col("at") == F.col("stays.at")).alias("kept"),
        F.col("digest").alias("text_sha256"),
        *["row"] * carry,
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of `docs` without further copies of any text."""
    return mark_exact_copies(docs, carry=True).where("kept").select("row.*")


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of identical texts."""
    return mark_exact_copies(corpus.documents(spark, folder))


#: The same groups stated as plain SQL.
EXACT_COPY_GROUPS_SQL = """
WITH texts AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       text_sha256
FROM texts
WINDOW same AS (PARTITION BY text_sha256)
"""
