"""From raw documents to a training mix, in stages.

Each stage takes the documents that the one before kept, with the folder of the
corpus tables for what else it needs, and returns those that it keeps. The last
one returns the mix: blocks of words with their shard, slot and source.

A stage's result must be stored before the next stage starts, as `run` does: the
next one first deletes the working tables of the stage before. So a process runs
one pipeline at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from garoa.llm import corpus, decontaminate, exact_copies, simhash, toxicity
from garoa.llm.mixing import Mix
from garoa.sources.tables import table_path


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_workspace = corpus.Workspace()


def in_workspace(stage: Stage) -> Stage:
    """`stage`, with the working tables of the stage before deleted first."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        _workspace.clear(spark)
        with _workspace:
            return stage(spark, docs, sf_dir)

    return run_stage


@in_workspace
def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, accepts."""
    return toxicity.drop_toxic(docs, toxicity.learn_from_labels(spark, docs, sf_dir))


@in_workspace
def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of identical texts."""
    return exact_copies.drop_exact_copies(docs)


@in_workspace
def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts with almost the same fingerprint."""
    return simhash.drop_near_copies(docs)


@in_workspace
def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without questions of the benchmark."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


@in_workspace
def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blocks of words, with sources in their target shares."""
    return Mix(docs, with_text=True).texts()


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("decontamination", without_benchmarks),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix made of all documents in `sf_dir`; each stage's result is written and read again."""
    docs = corpus.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = corpus.settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
