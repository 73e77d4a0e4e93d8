"""Mixing sources to target weights.

The words of each source are laid in a row and packed into blocks of fixed
length. The mix has a number of slots for blocks, dealt out over output shards:
each shard draws how many of its slots go to which source from a multinomial
distribution over what the sources still have to give. The slots of a source are
numbered through, and a pseudorandom permutation of its block numbers, a new one
for each pass over the source, says which block fills which slot. So slots and
texts meet in one join by block number, and reruns give the same mix.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from garoa.llm import corpus
from garoa.llm.corpus import text_slices

BLOCK_WORDS = 128
SHARD_SLOTS = 65_536
#: No source, and so no document, is used more often than this.
PASSES = 3
#: Documents whose words are numbered by one task.
PACK_ROWS = 50_000
SEED = 20


def target_words(sizes: list[int], weights: list[int], passes: int = PASSES) -> list[float]:
    """Shares of all words by weight, none above `passes` times its size; what is cut goes to the others."""
    sizes, weights = np.array(sizes, float), np.array(weights, float)
    full = sizes == 0
    targets = np.zeros(len(sizes))
    while not full.all():
        left = sizes.sum() - passes * sizes[full].sum()
        targets = np.where(full, passes * sizes, left * weights / weights[~full].sum())
        over = ~full & (targets > passes * sizes)
        if not over.any():
            break
        full |= over
    return np.where(full, passes * sizes, targets).tolist()


def draw_slots(slots: list[int], shard_slots: int, seed: int) -> list[tuple[int, int, int, int]]:
    """Rows (shard, source number, its first slot, slots): multinomial draws that use up `slots` exactly."""
    rng, left, rows = np.random.default_rng(seed), np.array(slots, np.int64), []
    given, shard = np.zeros_like(left), 0
    while left.sum():
        drawn, open_slots = np.zeros_like(left), min(shard_slots, int(left.sum()))
        while missing := open_slots - int(drawn.sum()):
            rest = left - drawn
            drawn += np.minimum(rng.multinomial(missing, rest / rest.sum()), rest)
        rows += [(shard, int(s), int(given[s]), int(drawn[s])) for s in np.flatnonzero(drawn)]
        given, left, shard = given + drawn, left - drawn, shard + 1
    return rows


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0 to `size` - 1 for each `key`, at `index`.

    Four Feistel rounds permute the next power of four; what falls outside goes round again.
    """
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        low, high = out[todo] & mask[todo], out[todo] >> half[todo]
        for turn in range(4):
            mixed = (low + key[todo] + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            low, high = high ^ ((mixed >> np.uint64(32)) & mask[todo]), low
        out[todo] = high << half[todo] | low
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


@F.arrow_udf(LongType())
def _block_of(slot: pa.Array, blocks: pa.Array, source: pa.Array) -> pa.Array:
    slot, blocks, source = (x.to_numpy(zero_copy_only=False) for x in (slot, blocks, source))
    key = (source * 64 + slot // blocks).astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)
    return pa.array(permuted(slot % blocks, blocks, key))


class Mix:
    """A planned mix of `docs` (`doc_id`, `source`, `text`).

    `rows` has every document with the source's figures and the place of its
    words (`first`, `size`) in the source. `slots` has a row per slot of the mix:
    `shard`, `source_no`, `block`. Sources are weighted by `weights` in turn, in
    code-point order with the null source last. Null and empty texts have no
    words and are never taken; rows that repeat an id count as documents of their
    own; other columns are ignored.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: tuple[int, ...] = (1, 2, 3),
        block_words: int = BLOCK_WORDS,
        shard_slots: int = SHARD_SLOTS,
        seed: int = SEED,
        with_text: bool = False,
    ):
        self.block_words = block_words
        spark = docs.sparkSession
        rows = corpus.settle(
            docs.select(
                "doc_id", "source", corpus.count_words("text").alias("size"),
                F.monotonically_increasing_id().alias("at"), *["text"] * with_text,
            ),
            "sizes",
        )
        # One row for each source; a corpus has thousands at most.
        found = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs")).collect()
        found.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
        sizes = [r["size"] for r in found]
        targets = target_words(sizes, [weights[i % len(weights)] for i in range(len(found))])
        blocks = [-(-size // block_words) for size in sizes]
        slots = [round(t * b / s) if s else 0 for t, b, s in zip(targets, blocks, sizes)]
        sources = spark.createDataFrame(
            [(r.source, i, sizes[i], targets[i]) for i, r in enumerate(found)],
            "source string, source_no int, source_size long, target double",
        )
        packs = -(-sum(r.docs for r in found) // PACK_ROWS) or 1
        rows = (
            rows.withColumn("pack", F.pmod(F.xxhash64("doc_id", "at"), F.lit(packs)))
            .join(sources.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
            .drop("named")
        )
        before = Window.partitionBy("source_no").orderBy("pack").rowsBetween(Window.unboundedPreceding, -1)
        offsets = (
            rows.groupBy("source_no", "pack")
            .agg(F.sum("size").alias("words"))
            .select("source_no", "pack", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
        )
        inside = Window.partitionBy("source_no", "pack").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
        placed = rows.select("source_no", "pack", "at", (F.sum("size").over(inside) - F.col("size")).alias("inner"))
        self.rows = rows.join(
            placed.join(offsets, ["source_no", "pack"]).select("at", (F.col("offset") + F.col("inner")).alias("first")),
            "at",
        )
        drawn = draw_slots(slots, shard_slots, seed + zlib.crc32(repr(sizes).encode()))
        per_source = {i: b for i, b in enumerate(blocks)}
        dealt = spark.createDataFrame(
            [(*row, per_source[row[1]]) for row in drawn],
            "shard int, source_no int, first_slot long, slots long, blocks long",
        )
        self.slots = dealt.select(
            "shard", "source_no", "blocks",
            F.explode(F.sequence("first_slot", F.col("first_slot") + F.col("slots") - 1)).alias("slot"),
        ).select("shard", "source_no", "slot", _block_of("slot", "blocks", "source_no").alias("block"))

    def taken(self) -> DataFrame:
        """Each document with the number of its words in the mix, repeats counted."""
        n = self.block_words
        last = F.floor((F.col("first") + F.col("size") - 1) / n)
        pieces = self.rows.where("size > 0").select(
            "at", "source_no", "first", "size",
            F.explode(F.sequence(F.floor(F.col("first") / n), last)).alias("block"),
        )
        words = F.least(F.col("first") + F.col("size"), (F.col("block") + 1) * n) - F.greatest(
            F.col("first"), F.col("block") * n
        )
        uses = self.slots.groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("uses"))
        taken = (
            pieces.select("at", "source_no", "block", words.alias("words"))
            .join(uses, ["source_no", "block"])
            .groupBy("at")
            .agg(F.sum(F.col("words") * F.col("uses")).alias("taken"))
        )
        return self.rows.join(taken, "at", "left").select(
            "doc_id", "size", "source_size", "target",
            F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source",
        )

    def texts(self) -> DataFrame:
        """The mix itself: `shard`, `slot`, `source` and the text of each block, documents on lines of their own."""
        n = self.block_words

        @F.arrow_udf("array<struct<block: bigint, text: string>>")
        def cut(text: pa.Array, first: pa.Array) -> pa.Array:
            out = []
            for start, part in text_slices(text):
                for at, words in enumerate(part, start):
                    words, place = words.as_py().encode().split(), first[at].as_py()
                    edges = [0, *range(n - place % n, len(words), n), len(words)] if words else []
                    out.append(
                        [
                            {"block": (place + a) // n, "text": b" ".join(words[a:b]).decode()}
                            for a, b in zip(edges, edges[1:])
                        ]
                    )
            return pa.array(out, pa.list_(pa.struct({"block": pa.int64(), "text": pa.string()})))

        blocks = (
            self.rows.select("source_no", "source", "first", F.explode(cut("text", "first")).alias("piece"))
            .groupBy("source_no", "piece.block")  # the keys of the join below, so blocks stay where they are
            .agg(
                F.any_value("source").alias("source"),
                F.array_sort(F.collect_list(F.struct("first", "piece.text"))).alias("pieces"),
            )
            .select("source_no", "source", "block", F.array_join("pieces.text", "\n").alias("text"))
        )
        return self.slots.join(blocks, ["source_no", "block"]).select("shard", "slot", "source", "text")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, next to its source's size and target."""
    return Mix(corpus.documents(spark, folder)).taken()
