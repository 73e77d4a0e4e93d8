"""Phrases whose words occur together far more often than apart.

Every word of a text starts one window of the longest phrase length; where a piece
of text ends early, the window is padded. These windows are the only thing that
is counted. A phrase is the beginning of a window wherever it occurs, so a rollup
over the window's columns gives the counts of all shorter phrases.

Most long windows occur once. So runs of two words, then of three, are counted in a
fixed number of hashed cells first. A run in a cell that stays below the smallest
phrase count cannot be part of any phrase, so windows are padded from there on. That
changes no count that matters, however full the cells are: it only saves rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from garoa.llm import corpus
from garoa.llm.corpus import split_words, text_bytes, text_slices

#: Words of the longest phrase.
LONGEST = 4
#: Occurrences that a phrase needs.
LEAST = 30
#: A phrase goes if a longer one around it has at least this share (in %) of its occurrences.
COVERED = 80
#: Phrases listed per language.
TOP = 2000
SCALE = 2_000_000
#: Runs of one length are counted in 2 to this power of cells; a bitmap of them takes 16 MB.
CELL_BITS = 27
#: Bits in one value of Spark's bitmap functions.
BITMAP_BITS = 8 * 4096

#: Punctuation and line ends, at which pieces of text end.
BREAKS = b".,;:!?\n\v\f\r"
_BREAK = np.isin(np.arange(256), list(BREAKS))
_GAP = _BREAK | np.isin(np.arange(256), [9, 32])
#: A-Z lower-cased, breaks as spaces.
_PLAIN = bytes(32 if _BREAK[c] else c for c in bytes(range(256)).lower())


def words_in_pieces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts in a row, and whether the next one follows each in the same piece of text."""
    data, ends = text_bytes(texts)
    plain = pa.py_buffer(data.tobytes().translate(_PLAIN))
    spaced = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends.astype(np.int64)), plain)
    words, _ = split_words(spaced)
    gap, edge = _GAP[data], np.zeros(len(data) + 1, bool)
    edge[ends] = True  # where a text begins, a word may begin without a gap before it
    begins = ~gap & (np.concatenate([[True], gap[:-1]]) | edge[:-1])
    piece = np.cumsum(_BREAK[data] | edge[:-1])[begins] if len(data) else np.zeros(0, int)
    return words.dictionary_encode(), np.append(piece[1:] == piece[:-1], [False] * min(1, len(piece)))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.DictionaryArray, np.ndarray]]:
    """The words of parts of the texts of one language, and whether the next one follows each."""
    for batch in batches:
        for lang in batch.column("lang").unique().to_pylist():
            own = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
            for _, part in text_slices(own):
                words, follows = words_in_pieces(part)
                if len(words):
                    yield lang, words, follows


def _runs(
    lang: str, words: pa.DictionaryArray, follows: np.ndarray, longest: int, frequent: list[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 2 words, then 3 and so on: whether the run from each word on may be frequent, and its cell.

    `frequent` holds the bitmaps known so far, for the shortest runs.
    """
    seed = xxhash.xxh3_64_intdigest(lang)
    known = np.array([xxhash.xxh3_64_intdigest(w, seed) for w in words.dictionary.to_pylist()], np.uint64)
    word = run = known[words.indices.to_numpy()]
    alive = np.ones(len(run), bool)
    for size in range(2, longest + 1):
        run = (run * np.uint64(0x9E3779B97F4A7C15) ^ np.roll(word, 1 - size)) * np.uint64(0xD6E8FEB86659FD93)
        cell = (run >> np.uint64(64 - CELL_BITS)).astype(np.int64)
        alive = alive & follows & np.append(alive[1:], False)  # with both shorter runs inside it
        if size - 2 < len(frequent):
            alive &= (frequent[size - 2][cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
        yield alive, cell


def frequent_cells(texts: DataFrame, size: int, least: int, shorter: list[Broadcast]) -> np.ndarray:
    """One bit for each cell: whether its runs of `size` words occur `least` times or more in all."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            *_, (alive, cell) = _runs(*part, size, [b.value for b in shorter])
            found, n = np.unique(cell[alive], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["cell", "n"])

    often = texts.mapInArrow(cells, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    from_one = F.col("cell") + 1  # the bitmap functions count so
    parts = often.groupBy(F.bitmap_bucket_number(from_one).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(from_one)).alias("bits")
    )
    bits = np.zeros((max(1, 2**CELL_BITS // BITMAP_BITS), BITMAP_BITS // 8), np.uint8)
    for part, own in parts.toLocalIterator():
        bits[part - 1] = np.frombuffer(own, np.uint8)
    return bits.ravel()


def longest_windows(texts: DataFrame, longest: int, frequent: list[Broadcast]) -> DataFrame:
    """A window for each word: the word and those after it, as columns `w1`, `w2` and so on, padded with ``""``.

    `n` is 1, or how many equal windows of a single word a slice of the texts has.
    """
    leads = [f"w{k}" for k in range(1, longest + 1)]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, follows in _slices(batches):
            reached = [alive for alive, _ in _runs(lang, words, follows, longest, [b.value for b in frequent])]
            codes, padding = words.indices.to_numpy(), len(words.dictionary)
            alone = np.bincount(codes[~reached[0]], minlength=padding)
            single, at = np.flatnonzero(alone), np.flatnonzero(reached[0])
            n = np.concatenate([alone[single], np.ones(len(at), np.int64)])
            columns = [np.concatenate([single, codes[at]])]
            for ahead, inside in enumerate(reached, 1):
                led = np.where(inside[at], np.roll(codes, -ahead)[at], padding)
                columns.append(np.concatenate([np.full(len(single), padding), led]))
            known = pa.array([*words.dictionary.to_pylist(), ""], pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(n), pa.string()), *[known.take(pa.array(c)) for c in columns], pa.array(n)],
                ["lang", *leads, "n"],
            )

    return texts.mapInArrow(windows, f"lang string, {', '.join(f'{w} string' for w in leads)}, n long")


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """Each `phrase` of up to `longest` words with its count `f` of at least `least`, by `lang`.

    `words` holds the phrase as a list; the empty phrase counts all words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    frequent: list[Broadcast] = []
    for size in range(2, longest):
        frequent.append(docs.sparkSession.sparkContext.broadcast(frequent_cells(texts, size, least, frequent)))
    leads = [f"w{k}" for k in range(1, longest + 1)]
    counted = longest_windows(texts, longest, frequent).groupBy("lang", *leads).agg(F.sum("n").alias("n"))
    # Summed-up columns are null, padding is not: prefixes that end in padding repeat a shorter one.
    words = F.array_compact(F.array(*leads))
    return (
        counted.rollup("lang", *leads)
        .agg(F.sum("n").alias("f"))
        .where((F.col("f") >= least) & F.col("lang").isNotNull())
        .select("lang", words.alias("words"), "f")
        .where(~F.array_contains("words", ""))
        .withColumn("phrase", F.array_join("words", " "))
    )


def _parts(words: Column, lengths: Column) -> Column:
    """All runs of neighbouring `words` with one of these lengths."""
    runs = F.transform(lengths, lambda n: F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.slice(words, i, n)))
    return F.flatten(runs)


def mine_collocations(
    docs: DataFrame, longest: int = LONGEST, least: int = LEAST, covered: int = COVERED, top: int = TOP
) -> DataFrame:
    """The `top` phrases of each language by how closely their words belong together.

    A phrase of `a` occurrences is cut in two where its parts, with `l` and `r`
    occurrences, have most occurrences without it: the score is 1,000,000 if they
    never occur apart. Phrases that nearly always stand inside a longer one are
    left out. `n` is the number of words in the language.

    Only the columns `text` and `lang` matter. Null texts and an empty table give
    nothing, a null language is `und`, and repeated rows count each time. Texts are
    read to their end; a very long one takes memory for its words in one task.
    """
    phrases = corpus.settle(frequent_phrases(docs, longest, least), "phrases")
    wide = "decimal(20,0)"  # products of counts may not fit 64 bits
    candidates = phrases.where(F.size("words") > 1).withColumnRenamed("f", "a")

    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    part = F.array_join(F.slice("words", F.lit(1), F.col("k")), " "), F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ")
    cuts = candidates.select("lang", "phrase", "words", "a", cut).select("lang", "phrase", "a", "k", part[0].alias("left"), part[1].alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    score = F.expr(f"CAST(a AS {wide}) * {SCALE} DIV (l + r)").alias("score")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    inner = F.explode(_parts(F.col("words"), F.sequence(F.lit(2), F.size("words") - 1))).alias("inner")
    around = candidates.where(F.size("words") > 2).select("lang", inner, "a")
    around = around.groupBy("lang", F.array_join("inner", " ").alias("phrase")).agg(F.max("a").alias("longer"))
    stands_alone = F.expr(f"longer IS NULL OR CAST(longer AS {wide}) * 100 < CAST(a AS {wide}) * {covered}")

    totals = phrases.where(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        lowest.join(around, ["lang", "phrase"], "left")
        .where(stands_alone)
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        .withColumn("rank", F.row_number().over(best).cast("long"))
        .where(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The closest phrases of each language in all documents."""
    return mine_collocations(corpus.documents(spark, folder))
