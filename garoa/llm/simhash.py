"""Near duplicates by SimHash fingerprints, compared exactly.

Distinct fingerprints are sorted into tiles by the number of bits set in each
quarter. Fingerprints a few bits apart have counts that differ by no more than
that, so most pairs of tiles are skipped. The others are compared in numpy,
every fingerprint of one with every fingerprint of the other, by exclusive-or
and bit count. No bucket is capped: a large tile is compared in blocks.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garoa.llm import corpus
from garoa.llm.components import connected_components

SHINGLE_WORDS = 3
RADIUS = 2
#: Fingerprints in one block of a tile.
BLOCK = 2048
QUARTERS = (48, 32, 16, 0)


def fingerprint(text: bytes, words_each: int) -> int:
    """A bit is 1 if it is set in more than half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*[words[i:] for i in range(words_each)]) if len(words) >= words_each else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], ">u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        part = hashes[start : start + 4096].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(words_each: int = SHINGLE_WORDS):
    """A column function: the fingerprint of a text as a long. Null and empty texts give 0."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint((t.as_py() or "").encode(), words_each) for t in texts], pa.int64())

    return of


def linked(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Ties (a, b) that connect what pairs up to `radius` bits apart connect, at most one for each entry."""
    found = []
    for start in range(0, len(left), 256):
        apart = np.bitwise_count(left[start : start + 256, None] ^ right[None, :])
        i, j = np.nonzero(apart <= radius)
        found.append((i + start, j + len(left)))
    i, j = (np.concatenate(x) for x in zip(*found))
    both = np.concatenate([left, right])
    label = np.arange(len(both))
    while True:
        low = np.minimum(label[i], label[j])
        lower = label.copy()
        np.minimum.at(lower, i, low)
        np.minimum.at(lower, j, low)
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    tied = both != both[label]
    return both[tied], both[label][tied]


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Ties `a`, `b` between distinct values of column `print` that connect all pairs up to `radius` bits apart."""
    counts = [F.bit_count(F.shiftrightunsigned("print", s).bitwiseAND(0xFFFF)) for s in QUARTERS]
    distinct = prints.select("print").distinct().withColumn("tile", F.array(*counts))
    sizes = distinct.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    tiles = (
        distinct.join(sizes, "tile")
        .groupBy("tile", F.pmod(F.xxhash64("print"), F.col("blocks")).alias("block"))
        .agg(F.collect_list("print").alias("prints"))
    )
    tiles = corpus.settle(tiles, "tiles")
    steps = [s for s in itertools.product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius]
    steps = [list(s) for s in steps if s >= (0, 0, 0, 0)]  # each pair of tiles once
    near = F.explode(F.array(*[F.array(*map(F.lit, s)) for s in steps])).alias("step")
    left = tiles.select(F.col("tile").alias("from"), F.col("block").alias("nth"), F.col("prints").alias("left"), near)
    left = left.withColumn("tile", F.zip_with("from", "step", lambda x, y: x + y)).drop("step")
    pairs = left.join(tiles, "tile").where("tile <> from OR block >= nth")

    @F.arrow_udf("array<struct<a: bigint, b: bigint>>")
    def ties(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right):
            a, b = linked(x.values.to_numpy(), y.values.to_numpy(), radius)
            out.append([{"a": p, "b": q} for p, q in zip(a.tolist(), b.tolist())])
        return pa.array(out, pa.list_(pa.struct({"a": pa.int64(), "b": pa.int64()})))

    return pairs.select(F.explode(ties("left", "prints")).alias("tie")).select("tie.*")


def near_copy_groups(
    docs: DataFrame, words_each: int = SHINGLE_WORDS, radius: int = RADIUS, carry: bool = False
) -> DataFrame:
    """Each document with its `print` and the smallest `doc_id` it is connected to, as `component_id`.

    `kept` marks one row of each component, that with this id. Texts without
    words have fingerprint 0 and are linked like any other; rows that repeat an id
    are documents of their own; a null id is larger than any other. `carry`
    returns all columns in the struct `row`; further columns do not matter.
    """
    rows = docs.select(
        "doc_id",
        fingerprints(words_each)("text").alias("print"),
        F.monotonically_increasing_id().alias("at"),
        *[corpus.whole_row(docs).alias("row")] * carry,
    )
    rows = corpus.settle(rows, "fingerprints")
    components = connected_components(near_links(rows, radius))
    by_print = (
        rows.groupBy("print")
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "at")).alias("first"))
        .join(components.withColumnRenamed("node", "print"), "print", "left")
        .withColumn("component", F.coalesce("component", "print"))
    )
    firsts = by_print.groupBy("component").agg(F.min("first").alias("first"))
    firsts = by_print.select("print", "component").join(firsts, "component").select("print", "first")
    return rows.join(firsts, "print").select(
        "doc_id", "print", F.col("first.doc_id").alias("component_id"),
        (F.col("at") == F.col("first.at")).alias("kept"), *["row"] * carry,
    )


def drop_near_copies(docs: DataFrame, words_each: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The rows of `docs`, one of each group of near copies."""
    return near_copy_groups(docs, words_each, radius, carry=True).where("kept").select("row.*")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    groups = near_copy_groups(corpus.documents(spark, folder))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
