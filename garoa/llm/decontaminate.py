"""Benchmark questions in training text, also with other numbers, names or units.

Words become a template: numbers, names and units turn into placeholders, all
other words are lower-cased. Windows of the template are hashed and joined with
those of the benchmark. Along each alignment of a document with a question, what
stands in the placeholders is compared: a value of the question must stand for
one value in the document throughout, as it does in a re-parameterised copy.

Windows are also compared word for word in lower case, because a name is only
known by its capital: a copy in other case has the same words, but another template.

Before the join, a bit table of fixed size says for each window of a document
whether the benchmark may have it. It only saves work: however full it gets, no
shared window is lost.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garoa.llm import corpus
from garoa.llm.corpus import SMALL_SLICE_BYTES, split_words, text_slices
from garoa.sources.tables import table_path

WINDOW = 8
#: Words in a window that must stand for themselves.
PLAIN_WORDS = 4
#: A question shorter than a window, of which every word must agree, counts with other values only if it has so many
#: plain words, or fewer and at least two numbers. "How old is Ann?" is too common a phrase to be one with another name.
PLAIN_IN_SHORT, PLAIN_WITH_NUMBERS = 5, 3
#: Share of a question's windows that a document must have.
SHARE = 0.5
TABLE_BITS = 25

NUMBER = re.compile(rb"[+-]?[$]?\d[\d.,:/]*(?:%|st|nd|rd|th|[a-z]{1,3})?")
UNITS = frozenset(
    b"mm cm m km in ft mi miles mile mg g kg lb lbs oz ml l liters litres s sec seconds second min minutes minute h "
    b"hr hours hour day days week weeks month months year years dollars dollar euros euro cents usd eur mph kmh percent".split()
)
MARKS = b".,;:!?\"'()[]{}*#&|-"


def template_word(word: bytes) -> tuple[bytes, bool]:
    """What a word is in a template, and whether that is a placeholder."""
    bare = word.strip(MARKS)
    low = bare.lower()
    if NUMBER.fullmatch(low):
        return b"<number>", True
    if low in UNITS:
        return b"<unit>", True
    text = bare.decode(errors="replace")
    if text[:1].isupper() and text[1:].islower():
        return b"<name>", True
    return text.lower().encode(), False


_HIT = pa.struct(
    {"window": pa.int64(), "at": pa.int64(), "of": pa.int64(), "fillers": pa.list_(pa.string())}
)


_STEP = 0x9E3779B97F4A7C15


def _window_hashes(words: np.ndarray):
    """A function that hashes the words from each of `begin` up to each of `end`, however many they are."""
    up, down = (np.full(len(words) + 1, x, np.uint64) for x in (_STEP, pow(_STEP, -1, 1 << 64)))
    up[0] = down[0] = 1
    up, down = np.multiply.accumulate(up), np.multiply.accumulate(down)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:-1], dtype=np.uint64)])

    def hashed(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (sums[end] - sums[begin]) * down[begin]
        value ^= value >> np.uint64(32)
        return value * np.uint64(0xD6E8FEB86659FD93)

    return hashed


def windows(size: int = WINDOW, table: bytes = b"", short: tuple[int, ...] = ()):
    """A column function: the windows of a text, only those in the bit `table` if there is one.

    Each is there as a template and, without fillers, with its words as they are but
    for case. A template has `size` words, or as many more as it takes to have enough
    plain words. Without a table, texts are questions: those shorter than a window have
    one of all their words, and `of` counts the windows that a copy can have. With
    a table they are documents, with further windows of each length in `short`.
    """

    def of_slice(texts: pa.Array) -> list[list[dict]]:
        words, counts = split_words(texts)
        coded = words.dictionary_encode()
        known = [w.encode() for w in coded.dictionary.to_pylist()]
        template = [template_word(w) for w in known]
        codes = coded.indices.to_numpy()
        slot = np.array([open_ for _, open_ in template], bool)
        told = [w if not open_ else k.strip(MARKS).decode().lower().encode() for k, (w, open_) in zip(known, template)]
        templates, as_told = (
            _window_hashes(np.array([xxhash.xxh64_intdigest(w) for w in form], np.uint64)[codes])
            for form in ([w for w, _ in template], told)
        )
        bits = np.frombuffer(table, np.uint8)
        ends = np.cumsum(counts)
        begin, owner = np.arange(len(codes)), np.repeat(np.arange(len(texts)), counts)
        starts, stop = (ends - counts)[owner], ends[owner]
        plain = np.concatenate([[0], np.cumsum(~slot[codes])])
        numbers = np.concatenate([[0], np.cumsum(np.array([w == b"<number>" for w, _ in template], bool)[codes])])
        grown = np.maximum(begin + size, np.searchsorted(plain, plain[:-1] + min(PLAIN_WORDS, (size + 1) // 2)))
        of = np.zeros(len(texts), int)
        out: list[list[dict]] = [[] for _ in range(len(texts))]

        def add(hashed, end: np.ndarray, ok: np.ndarray) -> None:
            at = np.flatnonzero(ok)
            value = hashed(at, end[at])
            if table:
                place = value >> np.uint64(64 - TABLE_BITS)
                hit = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                at, value = at[hit], value[hit]
            for a, b, window in zip(at.tolist(), end[at].tolist(), value.view(np.int64).tolist()):
                fillers = [known[c].strip(MARKS).decode() for c in codes[a:b] if slot[c] and hashed is templates]
                out[owner[a]].append({"window": window, "at": a - int(starts[a]), "of": int(of[owner[a]]), "fillers": fillers})

        for length in (size, *short) if table else (np.minimum(counts, size)[owner],):
            end, whole = np.where(length < size, begin + length, grown), begin + length
            ok, fits = end <= stop, whole <= stop
            if not table:
                fits &= ok | ~np.isin(owner, owner[ok])
                of = np.bincount(owner[fits], minlength=len(texts))
            end, whole = np.minimum(end, stop), np.minimum(whole, stop)
            own = plain[end] - plain[begin]
            telling = (own >= PLAIN_IN_SHORT) | (own == end - begin)
            telling |= (own >= PLAIN_WITH_NUMBERS) & (numbers[end] - numbers[begin] >= 2)
            add(templates, end, ok & (telling | (length >= size)))
            # Without placeholders, both forms of a window are the same.
            add(as_told, whole, fits & (plain[whole] - plain[begin] < length))
        return out

    @F.arrow_udf("array<struct<window: bigint, at: bigint, of: bigint, fillers: array<string>>>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([hits for _, part in text_slices(texts, SMALL_SLICE_BYTES) for hits in of_slice(part)], pa.list_(_HIT))

    return found


def bit_table(hashes: DataFrame) -> bytes:
    """A table of 2 to the `TABLE_BITS` bits with those of column `window` set; built in tasks, 4 MB at most."""
    place = F.shiftrightunsigned("window", 64 - TABLE_BITS) + 1
    parts = (
        hashes.groupBy(F.bitmap_bucket_number(place).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        .collect()
    )
    table = bytearray(1 << (TABLE_BITS - 3))
    for part in parts:
        start = (part.part - 1) * len(part.bits)
        table[start : start + len(part.bits)] = part.bits
    return bytes(table)


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, share: float = SHARE) -> DataFrame:
    """Rows `doc_id`, `item_id`, `share` (of the question's windows found) and `changed` (placeholders with other values).

    A pair counts when one alignment, or several with consistent placeholders,
    have at least `share` of the question. Null and empty texts match nothing, nor
    do empty tables; repeated rows of `docs` or `benchmark` give the pair once;
    further columns do not matter. Texts are read to their end, in slices of whole
    texts, so a very long one takes memory for its words in one task.
    """
    asked = benchmark.select("item_id", F.explode(windows(size)("text")).alias("w")).select(
        "item_id", "w.window", F.col("w.at").alias("item_at"), "w.of", F.col("w.fillers").alias("asked")
    )
    asked = corpus.settle(asked.distinct(), "questions")
    table = bit_table(asked)
    words = benchmark.select(corpus.count_words("text").alias("n"))
    short = tuple(r.n for r in words.where(F.col("n").between(1, size - 1)).distinct().collect())
    seen = docs.select("doc_id", F.explode(windows(size, table, short)("text")).alias("w")).select(
        "doc_id", "w.window", F.col("w.at").alias("doc_at"), F.col("w.fillers").alias("told")
    )
    pairs = F.arrays_zip("asked", "told")
    aligned = (
        seen.join(asked, "window")
        .groupBy("doc_id", "item_id", "of", (F.col("doc_at") - F.col("item_at")).alias("shift"))
        .agg(F.collect_set("item_at").alias("found"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("slots"))
        .where(F.size(F.array_distinct("slots.asked")) == F.size("slots"))
    )
    return (
        aligned.groupBy("doc_id", "item_id", "of")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set("found")))).alias("found"),
            F.max(F.size(F.filter("slots", lambda s: s.asked != s.told))).alias("changed"),
        )
        .select("doc_id", "item_id", (F.col("found") / F.col("of")).alias("share"), "changed")
        .where(F.col("share") >= share)
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` without a benchmark question in their text.

    Each row is judged by its own text, also where ids are missing or repeated.
    Null and empty texts stay, an empty table stays empty, and further columns are
    kept whatever their names.
    """
    key = F.struct("row.doc_id", F.xxhash64("row.text").alias("text"))
    rows = docs.select(corpus.whole_row(docs).alias("row")).withColumn("key", key)
    leaks = find_leaks(rows.select(F.col("key").alias("doc_id"), "row.text"), benchmark).select(F.col("doc_id").alias("key"))
    return rows.join(leaks.distinct(), "key", "left_anti").select("row.*")


def leaked_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark questions, with how much of each."""
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    return find_leaks(corpus.documents(spark, folder), benchmark)
