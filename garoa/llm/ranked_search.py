"""The best matching documents for each question, found through bit-sliced Bloom signatures.

One pass over the texts builds the index: documents of like length form blocks, and
each block holds a table of bits with a column per document. A term sets some bits
of its document's column, chosen by its hash; it sets further ones if it occurs at
least 2, 4, 8 times and so on. So the rows of a term, combined, name every document
that holds it that often, and a few others.

A search adds up, slice by slice, what each term could at most give to a document.
That bound is never too low. The documents with the highest bounds are read and
scored; the lowest score in a question's list is then the one to beat. All documents
whose bound reaches it are read and scored exactly, and no others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from garoa.llm import corpus
from garoa.llm.corpus import split_words, text_bytes, text_slices
from garoa.sources.tables import table_path

#: Documents listed per question.
TOP = 10
#: Documents scored first for each question, to learn which score is to be beaten.
PROBES = 32
#: Questions whose bounds are worked out at once.
TOGETHER = 64
#: Documents in one block of the index at most.
BLOCK = 1024
#: Rows of bits per entry of the longest document of a block, and rows that an entry sets.
ROWS_EACH, HASHES = 8, 3
#: Occurrences are told apart up to 2 to this power.
LEVELS = 16

#: A-Z lower-cased, and everything but ASCII letters, digits and non-ASCII bytes as spaces.
_TERMS = bytes(c if c >= 128 or bytes([c]).isalnum() else 32 for c in bytes(range(256)).lower())


def split_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The terms of all texts in a row, and the number of terms in each text."""
    data, ends = text_bytes(texts)
    plain = pa.py_buffer(data.tobytes().translate(_TERMS))
    words, counts = split_words(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends.astype(np.int64)), plain))
    return words.dictionary_encode(), counts


def hashed(terms: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(t) for t in terms], np.uint64)


def _rows(terms: np.ndarray, level: int, height: int) -> np.ndarray:
    """The rows, of `height` in all, that terms set for occurring 2 to the power of `level` times."""
    mixed = (terms + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return np.stack([(mixed >> np.uint64(20 * k)) % np.uint64(height) for k in range(HASHES)]).astype(np.int64)


def _signatures(terms: np.ndarray, owner: np.ndarray, times: np.ndarray, documents: int) -> tuple[int, bytes]:
    """Height and bits of the table of a block, from its different terms, their documents and occurrences."""
    entries = np.bincount(owner, np.floor(np.log2(times)) + 1, documents) if len(owner) else np.zeros(1)
    height = 2 ** max(6, math.ceil(math.log2(ROWS_EACH * max(1, entries.max()))))
    bits = np.zeros((height, documents), bool)
    for level in range(LEVELS):
        often = times >= 2**level
        bits[_rows(terms[often], level, height), owner[often]] = True
    return height, np.packbits(bits, axis=1).tobytes()


INDEX = "ids array<bigint>, n array<bigint>, height int, bits binary, asked array<int>, held array<bigint>"


def build_index(docs: DataFrame, asked: list[str]) -> DataFrame:
    """Blocks of documents with their ids, lengths in terms and signatures.

    `asked` and `held` say how many documents of the block hold which of the asked terms.
    """
    asked_at = {t: i for i, t in enumerate(asked)}

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for start, part in text_slices(batch.column("text")):
                words, counts = split_terms(part)
                known = words.dictionary.to_pylist()
                own = np.array([asked_at.get(t, -1) for t in known] or [-1])
                pairs, times = np.unique(
                    np.repeat(np.arange(len(part)), counts) * (len(known) + 1) + words.indices.to_numpy(), return_counts=True
                )
                owner, term = np.divmod(pairs, len(known) + 1)
                codes = hashed(known) if known else np.zeros(1, np.uint64)
                size = np.floor(np.log2(np.maximum(counts, 1))).astype(int)
                for like in np.unique(size[counts > 0]):
                    every = np.flatnonzero((size == like) & (counts > 0))
                    for first in range(0, len(every), BLOCK):
                        inside = every[first : first + BLOCK]
                        place = np.full(len(part), -1)
                        place[inside] = np.arange(len(inside))
                        here = place[owner] >= 0
                        height, bits = _signatures(codes[term[here]], place[owner[here]], times[here], len(inside))
                        held = np.bincount(own[term[here]] + 1, minlength=2)[1:]
                        yield pa.RecordBatch.from_pylist([{
                            "ids": [ids[start + i] for i in inside], "n": counts[inside].tolist(), "height": height, "bits": bits,
                            "asked": np.flatnonzero(held).tolist(), "held": held[held > 0].tolist(),
                        }], schema=_INDEX)

    return docs.select("doc_id", "text").mapInArrow(blocks, INDEX)


_INDEX = pa.schema({
    "ids": pa.list_(pa.int64()), "n": pa.list_(pa.int64()), "height": pa.int32(), "bits": pa.binary(),
    "asked": pa.list_(pa.int32()), "held": pa.list_(pa.int64()),
})


@dataclass
class Questions:
    """All questions, the weights of their terms, and what the scores take from the whole corpus."""

    items: list  # their ids
    terms: list[str]
    holds: list[np.ndarray]  # the terms of each question, by number
    weights: np.ndarray
    documents: int
    words: int

    def damping(self, n: np.ndarray) -> np.ndarray:
        """8 times the length of documents, in % of the mean length, which counts for 90% of it."""
        return 8 * (10 + 90 * n * self.documents // self.words)

    def groups(self) -> Iterator[slice]:
        for start in range(0, len(self.items), TOGETHER):
            yield slice(start, min(start + TOGETHER, len(self.items)))


def gain(times: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a term of weight 1 gives to a document that holds it so many times."""
    return 1_000_000_000 * times // np.maximum(1, 1000 * times + damping)


def bounds(questions: Questions, some: slice, n: np.ndarray, height: int, bits: bytes) -> np.ndarray:
    """What each document of a block can score at most, for some of the questions."""
    holds = questions.holds[some]
    terms = np.unique(np.concatenate(holds))
    codes = hashed([questions.terms[t] for t in terms])
    table = np.frombuffer(bits, np.uint8).reshape(height, -1)
    damping, most = questions.damping(n), np.zeros((len(terms), len(n)), np.int64)
    left, before = np.arange(len(terms)), np.zeros(len(n), np.int64)
    for level in range(min(LEVELS, int(n.max()).bit_length())):
        held = np.bitwise_and.reduce(table[_rows(codes[left], level, height)], axis=0)
        found = held.any(1)
        left, held = left[found], held[found]
        # Above the last level nothing is known but the length of the document.
        reached = gain(np.minimum(n, 2 ** (level + 1) - 1) if level < LEVELS - 1 else n, damping)
        most[left] += np.unpackbits(held, axis=1, count=len(n)) * (reached - before)
        before = reached
    most *= questions.weights[terms][:, None]
    return np.stack([most[np.searchsorted(terms, own)].sum(0) for own in holds])


def _candidates(index: DataFrame, questions: Broadcast, bars: np.ndarray | None = None) -> DataFrame:
    """Documents to be scored, each with the numbers of its questions.

    With `bars`, those whose bound reaches the question's bar; without, the
    `PROBES` with the highest bounds.
    """

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = questions.value
        best = np.zeros((len(asked.items), PROBES), np.int64)
        ids = np.full(best.shape, None, object)
        for block_ids, args in _blocks(batches):
            for some in asked.groups():
                both = np.hstack([best[some], bounds(asked, some, *args)])
                known = np.hstack([ids[some], np.broadcast_to(block_ids, (len(both), len(block_ids)))])
                top = np.argpartition(-both, PROBES - 1, axis=1)[:, :PROBES]
                best[some], ids[some] = np.take_along_axis(both, top, 1), np.take_along_axis(known, top, 1)
        question, place = np.nonzero(best)
        yield _found(ids[question, place], question, best[question, place])

    def reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = questions.value
        for block_ids, args in _blocks(batches):
            for some in asked.groups():
                most = bounds(asked, some, *args)
                question, place = np.nonzero(most >= bars[some, None])
                yield _found(block_ids[place], question + some.start, most[question, place])

    blocks = index.select("ids", "n", "height", "bits")
    found = blocks.mapInArrow(probes if bars is None else reaching, "doc_id bigint, question int, bound bigint")
    if bars is None:
        highest = Window.partitionBy("question").orderBy(F.desc("bound"), "doc_id")
        found = found.withColumn("nth", F.row_number().over(highest)).where(F.col("nth") <= PROBES)
    return found.groupBy("doc_id").agg(F.collect_set("question").alias("questions"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, tuple]]:
    for batch in batches:
        for row in batch.to_pylist():
            yield np.array(row["ids"], object), (np.array(row["n"]), row["height"], row["bits"])


def _found(ids: np.ndarray, question: np.ndarray, bound: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(ids.tolist(), pa.int64()), pa.array(question, pa.int32()), pa.array(bound, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "question", "bound"])


def exact_scores(questions: Broadcast):
    """A column function: the scores above 0 of a text for the questions with the given numbers."""
    kind = pa.list_(pa.struct({"question": pa.int32(), "score": pa.int64()}))

    @F.arrow_udf("array<struct<question: int, score: bigint>>")
    def of(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        asked, out = questions.value, []
        number = {t: i for i, t in enumerate(asked.terms)}
        for start, part in text_slices(texts):
            words, counts = split_terms(part)
            own = np.array([number.get(t, len(number)) for t in words.dictionary.to_pylist()] or [0])
            codes, ends = own[words.indices.to_numpy()], np.cumsum(counts)
            for i, end in enumerate(ends):
                times = np.bincount(codes[end - counts[i] : end], minlength=len(number) + 1)[:-1]
                each = asked.weights * gain(times, asked.damping(counts[i]))
                scores = [(q, int(each[asked.holds[q]].sum())) for q in wanted[start + i].as_py()]
                out.append([{"question": q, "score": s} for q, s in scores if s > 0])
        return pa.array(out, kind)

    return of


def _ranked(docs: DataFrame, candidates: DataFrame, questions: Broadcast, top: int) -> DataFrame:
    """The `top` rows of `docs` for each question among the candidates, exactly scored."""
    named = candidates.withColumnRenamed("doc_id", "candidate")
    scored = docs.select("doc_id", "text").join(named, F.col("doc_id").eqNullSafe(F.col("candidate")))
    best = Window.partitionBy("question").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (
        scored.select("doc_id", F.explode(exact_scores(questions)("text", "questions")).alias("found"))
        .select("doc_id", "found.*")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
    )


def search(docs: DataFrame, questions: DataFrame, top: int = TOP) -> DataFrame:
    """The `top` documents for each row of `questions`, with their `rank` and `score`.

    A score adds up the weights of the question's terms, rare ones weighing more,
    by how often the document holds them for its length. `questions` is a stated
    set of texts with an `item_id`, which every task holds; `docs` may be of any
    size. Each row is ranked for itself, also those that repeat an id or a text,
    and null ids rank behind others of the same score. Null and empty texts hold
    no terms: such questions and documents are not listed, and neither is anything
    for empty tables. Further columns do not matter. A very long text takes memory
    for its words in one task.
    """
    spark = docs.sparkSession
    rows = questions.select("item_id", "text").toArrow()
    words, counts = split_terms(pa.chunked_array(rows["text"].chunks, pa.string()).combine_chunks().fill_null(""))
    ends, codes = np.cumsum(counts), words.indices.to_numpy()
    holds = [np.unique(codes[e - n : e]) for e, n in zip(ends, counts) if n]
    items = [item for item, n in zip(rows["item_id"].to_pylist(), counts) if n]
    terms = words.dictionary.to_pylist()

    index = corpus.settle(build_index(docs, terms), "signatures")
    documents, length = index.agg(F.sum(F.size("ids")), F.sum(F.aggregate("n", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    held = index.select(F.explode(F.arrays_zip("asked", "held")).alias("x")).groupBy("x.asked").agg(F.sum("x.held"))
    holding = np.zeros(len(terms), np.int64)
    for term, n in held.collect():
        holding[term] = n
    weights = [math.floor(1000 * math.log((2 * (documents or 0) + 2) / (2 * int(n) + 1))) for n in holding]
    asked = spark.sparkContext.broadcast(
        Questions(items, terms, holds, np.array(weights, np.int64), documents or 0, length or 1)
    )

    probed = _ranked(docs, _candidates(index, asked), asked, top).groupBy("question").agg(F.count("*"), F.min("score"))
    bars = np.ones(len(items), np.int64)
    for question, n, lowest in probed.collect():
        if n == top:
            bars[question] = lowest
    named = spark.createDataFrame(list(enumerate(items)), f"question int, item_id {questions.schema['item_id'].dataType.simpleString()}")
    return _ranked(docs, _candidates(index, asked, bars), asked, top).join(F.broadcast(named), "question").select(
        "item_id", "rank", "doc_id", "score"
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matching documents for each benchmark question."""
    return search(corpus.documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))
