"""Near-duplicate passages by compact windows.

A text is a row of shingles, five words each. Two passages of 50 words or more that
differ in at most a fifth of their shingles have a run of 25 words in common, whatever
was changed, added or left out between such runs. So it is enough to let texts meet
where they share such a run.

Each run has a signature: the smallest hash among its strings of ten words. All runs that
share a signature at the same place make up one compact window: they lie between the next
smaller hashes on either side. The windows are the nodes of the Cartesian tree over the
hashes, and only few are as long as a run, so a text has about one for every eight words.

First the signatures alone are shuffled, to find those that several documents have. Then
only windows with such a signature travel, each with a byte for every shingle around it,
and are compared where they meet. Windows with the same surroundings form a class that is
compared once. A window is held against every other one that no chain of near copies
connects it to yet. So a passage that very many documents share costs each of them little,
and still no two documents with a passage in common end up in different groups. Where it
has more windows than one task can hold, they are dealt into slices that meet two by two.

Revisions that share a run of 25 words but no passage are compared pair by pair, so very
large groups of much changed copies take time that grows with the square of their number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from garoa.llm import corpus
from garoa.llm.components import connected_components
from garoa.llm.corpus import split_words
from garoa.llm.repeated_text import ANCHORS, SHARED, dealt, find_shared, list_anchors, placed, sorted_texts

SHINGLE = 5
#: Shingles in a passage of 50 words, the shortest that counts.
SHORTEST = 46
#: Words in the strings that give signatures, and strings in a run of 25 words.
STRING = 10
RUN = 16
#: Shingles that a window takes along on either side.
AROUND = 64
#: The most words added or left out at one place that a passage of this size can bear.
SHIFTS = 11
PART_BYTES = 4 << 20
#: Windows compared at once.
COMPARED = 4096
#: Windows of a block that one task takes; those of larger blocks are dealt into slices.
SLICE_BYTES = 16 << 20
LAST = (1 << 63) - 1

_WINDOW = np.dtype(
    [("block", "i4"), ("key", "u4"), ("part", "i4"), ("doc", "i4"), ("id", "i8"), ("tie", "i8")]
    + [("none", "?"), ("at", "i4"), ("around", "u1", 2 * AROUND + 1)]
)
WINDOWS = "block int, windows binary"
_windows_type = pa.schema([("block", pa.int32()), ("windows", pa.binary())])
_PLACES = ["part", "doc", "id", "tie", "start", "other_part", "other_doc", "other_id", "other_tie", "other_start", "end"]
MATCHES = "".join(f"{n} bigint, " for n in _PLACES) + "none boolean, similarity double"
_matches_type = pa.schema([(n, pa.int64()) for n in _PLACES] + [("none", pa.bool_()), ("similarity", pa.float64())])


def _strings(words: np.ndarray, left: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the strings of `size` words, 0 where fewer are left in the text."""
    value = np.zeros(len(words), np.uint64)
    for i in range(size):
        value *= np.uint64(0x9E3779B97F4A7C15)
        value[: max(0, len(words) - i)] += words[i:]
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xE7037ED1A0B428DB)
    value ^= value >> np.uint64(29)
    return np.where(left >= size, value | np.uint64(1), np.uint64(0))


def _spread(values: np.ndarray, pick: np.ufunc, width: int) -> np.ndarray:
    """`pick` over each run of `width` values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


def compact_windows(hashes: np.ndarray, shortest: int = RUN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Left end, place of the smallest hash and right end of the windows with at least `shortest` hashes; 0 parts texts."""
    if len(hashes) < shortest:
        return (np.zeros(0, int),) * 3
    low = _spread(hashes, np.minimum, shortest)
    pad = np.zeros(shortest - 1, np.uint64)
    smallest = _spread(np.concatenate([pad, low, pad]), np.maximum, shortest)
    nodes = np.flatnonzero(smallest == hashes)  # smaller neighbours of such a node are of this kind too
    values, places = hashes[nodes].tolist(), nodes.tolist()
    left, right, open_ = [-1] * len(nodes), [len(hashes)] * len(nodes), []
    for i, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            right[open_.pop()] = places[i]
        if open_:
            left[i] = places[open_[-1]]
        open_.append(i)
    left, right = np.array(left, int) + 1, np.array(right, int) - 1
    real = (right - left + 1 >= shortest) & (hashes[nodes] > 0)
    return left[real], nodes[real], right[real]


def _signatures(docs: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A part's documents, the places, documents and hashes of their signatures, all shingles, and where texts start."""
    docs, _, _ = sorted_texts(docs)
    texts = docs["text"].combine_chunks()
    words, counts = split_words(texts if isinstance(texts, pa.Array) else pa.array([], pa.string()), lower=True)
    coded = words.dictionary_encode()
    each = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
    each = each[coded.indices.to_numpy()]
    ends = np.concatenate([[0], np.cumsum(counts)])
    left = np.repeat(ends[1:], counts) - np.arange(len(each))
    strings = _strings(each, left, STRING)
    _, at, _ = compact_windows(strings)
    doc = np.searchsorted(ends, at, "right") - 1
    wanted = counts[doc] >= SHORTEST + SHINGLE - 1
    # Where a text repeats one string over and over, its first and last place are enough.
    same = (np.diff(strings[at]) == 0) & (np.diff(doc) == 0)
    wanted[1:-1] &= ~(same[1:] & same[:-1])
    at, doc = at[wanted], doc[wanted]
    return docs, at, doc, strings[at], _strings(each, left, SHINGLE), ends


def _list_signatures(blocks: int):
    """The signatures of a part, and whether several of its documents have them."""

    def make(docs: pa.Table) -> pa.Table:
        _, _, doc, signatures, _, _ = _signatures(docs)
        return list_anchors(docs["part"][0].as_py(), signatures, doc, blocks)

    return make


def _cut(blocks: int):
    """Windows of a part whose signature several documents have, with the shingles around it."""

    def make(docs: pa.Table, shared: pa.Table) -> pa.Table:
        if not docs.num_rows or not shared.num_rows:
            return _windows_type.empty_table()
        part = docs["part"][0].as_py()
        docs, at, doc, signatures, shingles, ends = _signatures(docs)
        block, key = placed(signatures, blocks)
        wanted = [
            np.frombuffer(k, np.uint32) | np.uint64(b) << np.uint64(32)
            for b, k in zip(shared["block"].to_pylist(), shared["keys"].to_pylist())
        ]
        own = np.flatnonzero(np.isin(block.astype(np.uint64) << np.uint64(32) | key, np.concatenate(wanted)))
        own = own[np.argsort(block[own], kind="stable")]
        at, doc = at[own], doc[own]
        out = np.zeros(len(own), _WINDOW)
        out["block"], out["key"], out["part"], out["doc"], out["at"] = block[own], key[own], part, doc, at - ends[doc]
        out["id"], out["tie"] = docs["id"].to_numpy()[doc], docs["tie"].to_numpy()[doc]
        out["none"] = docs["doc_id"].is_null().to_numpy()[doc]
        short = np.where(shingles > 0, np.maximum(shingles >> np.uint64(56), np.uint64(1)), 0).astype(np.uint8)
        for i in range(2 * AROUND + 1):
            there = at + (i - AROUND)
            inside = (there >= ends[doc]) & (there < ends[doc + 1])
            out["around"][:, i] = np.where(inside, short[np.where(inside, there, 0)], 0)
        known, first = np.unique(out["block"], return_index=True)
        rows = [x.tobytes() for x in np.split(out, first[1:])] if len(known) else []
        return pa.table({"block": pa.array(known, pa.int32()), "windows": pa.array(rows, pa.binary())})

    return make


def common_passages(own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, ...]:
    """The longest near copies around the middle of each pair of rows of shingles.

    Returns the first and last shingle in `own`, the first in `other`, and the similarity:
    the shared among all shingles of both places. It is 0 where no passage is similar enough.
    """
    n, width = own.shape
    shift = np.zeros(own.shape, np.int16)
    both = (own > 0) & (other > 0)
    hit = both & (own == other)
    row = np.arange(n)
    # Where both ends of what is there agree, nothing was added or left out between them.
    moved = np.flatnonzero(~(hit[row, np.argmax(both, axis=1)] & hit[row, width - 1 - np.argmax(both[:, ::-1], axis=1)]))
    mine, theirs, found, by_place = own[moved], other[moved], hit[moved], shift[moved]
    for by in (s for k in range(1, SHIFTS + 1) for s in (k, -k)):
        here, there = slice(max(0, -by), width - max(0, by)), slice(max(0, by), width - max(0, -by))
        same = (mine[:, here] == theirs[:, there]) & (mine[:, here] > 0)
        # One byte can agree by chance, three in a row hardly ever do.
        three = same[:, 2:] & same[:, 1:-1] & same[:, :-2]
        rows = np.flatnonzero(three.any(axis=1))
        same = np.zeros((len(rows), same.shape[1]), bool)
        for i in range(3):
            same[:, i : i + three.shape[1]] |= three[rows]
        new, at = np.nonzero(same & ~found[rows][:, here])
        by_place[rows[new], at + here.start] = by
        found[rows[new], at + here.start] = True
    hit[moved], shift[moved] = found, by_place
    # Shared shingles must be 4/5 of all: 9 * shared >= 4 * (size here + size there).
    total, place = np.cumsum(hit, axis=1, dtype=np.int16), np.arange(width, dtype=np.int16)
    first = 9 * (total - hit) - 8 * place - 4 * shift
    last = 9 * total - 8 * (place + 1) - 4 * shift
    first, last = np.where(hit, first, 9999)[:, : AROUND + 1], np.where(hit, last, -9999)[:, AROUND:]
    most = np.maximum.accumulate(last[:, ::-1], axis=1)[:, ::-1]
    # Most pairs have no end far enough from any start, and are done here.
    nearest = np.maximum(np.arange(AROUND + 1) + SHORTEST - 1 - SHIFTS - AROUND, 0)
    able = np.flatnonzero((most[:, nearest] >= first).any(axis=1))
    out = np.zeros(n, int), np.zeros(n, int), np.zeros(n, int), np.zeros(n)
    first, most, total, shift, row = first[able], most[able], total[able], shift[able], np.arange(len(able))
    reach = np.full(first.shape, -1)
    for step in (64, 32, 16, 8, 4, 2, 1):  # the last place where `most` is no less than `first`
        there = np.minimum(reach + step, AROUND)
        reach = np.where(np.take_along_axis(most, there, axis=1) >= first, there, reach)
    size = np.where(reach >= 0, reach + AROUND - place[: AROUND + 1] + 1, 0)
    start = np.argmax(size, axis=1)
    end = np.maximum(reach[row, start], 0) + AROUND
    begin, stop = start + shift[row, start], end + shift[row, end]
    shared = total[row, end] - total[row, start] + 1
    similar = shared / np.maximum(1, end - start + stop - begin + 2 - shared)
    enough = (size[row, start] >= SHORTEST) | ((size[row, start] > 0) & (stop - begin + 1 >= SHORTEST))
    for values, own_values in zip(out, (start, end, begin, np.where(enough, similar, 0.0))):
        values[able] = own_values
    return out


def _share_run(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether pairs of middles have a run in common that contains the string of their signature."""
    same = (own == other) & (own > 0)
    edge = np.zeros((len(own), 1), bool)
    before = np.argmin(np.hstack([same[:, RUN - 2 :: -1], edge]), axis=1)
    after = np.argmin(np.hstack([same[:, 1 - RUN :], edge]), axis=1)
    return before + after >= RUN - 1


def _roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """`parent`, where each place has the smallest of its group, after joining the groups of `a` and `b`."""
    while len(a):
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        apart = low < high
        a, b = a[apart], b[apart]
        np.minimum.at(parent, high[apart], low[apart])
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _compare(table: pa.Table) -> pa.Table:
    """Near copies among the windows of one or two slices of a block; enough of them to connect all that have any."""
    rows = [np.frombuffer(x, _WINDOW) for x in table["windows"].to_pylist()]
    windows, piece = np.concatenate(rows), np.repeat(table["slice"].to_numpy(), [len(x) for x in rows])
    order = np.lexsort([windows[n] for n in ("at", "doc", "part", "id", "key")])
    windows, piece = windows[order], piece[order]
    mix = np.random.default_rng(1).integers(0, 1 << 63, 2 * AROUND + 1, np.uint64) | np.uint64(1)
    around = windows["key"].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for i, by in enumerate(mix):
        around += windows["around"][:, i] * by
    _, leads, member = np.unique(around, return_index=True, return_inverse=True)
    copy = np.flatnonzero(leads[member] != np.arange(len(windows)))
    leads_of = leads[member[copy]]
    there = windows["around"][copy] > 0
    full = np.argmax(there, axis=1), 2 * AROUND - np.argmax(there[:, ::-1], axis=1)
    found = [(copy, leads_of, full[0], full[1], full[0], np.ones(len(copy)))]

    leads = np.sort(leads)
    key = windows["key"][leads]
    starts = np.flatnonzero(np.diff(key, prepend=key[:1] ^ np.uint32(1)))
    sizes = np.diff(starts, append=len(leads))
    parent, turn = np.arange(len(leads)), 0
    middle = np.ascontiguousarray(windows["around"][leads, AROUND - RUN + 1 : AROUND + STRING - SHINGLE + RUN])
    while len(starts := starts[(open_ := sizes > turn + 1)]):
        # Each group's next window is held against all that are not connected to it.
        sizes = sizes[open_]
        pivot = np.repeat(starts + turn, sizes)
        each = np.arange(len(pivot)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts, sizes)
        apart = parent[each] != parent[pivot]
        some = np.logical_or.reduceat(parent[each] != np.repeat(parent[starts], sizes), np.cumsum(sizes) - sizes)
        pivot, each = pivot[apart], each[apart]
        run = _share_run(middle[pivot], middle[each])
        pivot, each = pivot[run], each[run]
        for i in range(0, len(each), COMPARED):
            a, b = np.maximum(pivot[i : i + COMPARED], each[i : i + COMPARED]), np.minimum(pivot[i : i + COMPARED], each[i : i + COMPARED])
            *places, similar = common_passages(windows["around"][leads[a]], windows["around"][leads[b]])
            near = similar > 0
            found.append((leads[a[near]], leads[b[near]], *(x[near] for x in places), similar[near]))
            parent = _roots(parent, a[near], b[near])
        starts, sizes, turn = starts[some], sizes[some], turn + 1

    own, other, start, end, begin, similar = (np.concatenate(x) for x in zip(*found))
    apart = (windows["part"][own] != windows["part"][other]) | (windows["doc"][own] != windows["doc"][other])
    if table["low"][0].as_py() != table["high"][0].as_py():  # what a slice has in itself is found where it is alone
        apart &= piece[own] != piece[other]
    own, other, start, end, begin, similar = (x[apart] for x in (own, other, start, end, begin, similar))
    own, other = windows[own], windows[other]
    columns = {n: own[n] for n in ("part", "doc", "id", "tie", "none")} | {f"other_{n}": other[n] for n in ("part", "doc", "id", "tie")}
    columns |= {"start": own["at"] + start - AROUND, "end": own["at"] + end - AROUND + SHINGLE}
    columns |= {"other_start": other["at"] + begin - AROUND, "similarity": similar}
    return pa.table([pa.array(columns[f.name]).cast(f.type) for f in _matches_type], schema=_matches_type)


def _meetings(windows: DataFrame) -> DataFrame:
    """Rows of windows with the slices, `low` and `high`, that meet in a task: each one alone, and every two of a block.

    A passage that very many documents share fills its block, so only this bounds what a task holds.
    """
    sizes = windows.groupBy("block").agg(F.sum(F.octet_length("windows")).alias("size"))
    large = sizes.select("block", F.ceil(F.col("size") / SLICE_BYTES).cast("int").alias("slices")).where("slices > 1")
    slices = F.coalesce("slices", F.lit(1))
    return (
        windows.join(F.broadcast(large), "block", "left")
        .select("block", "windows", slices.alias("slices"), F.pmod(F.xxhash64("windows"), slices).cast("int").alias("slice"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select("block", "windows", "slice", F.least("slice", "other").alias("low"), F.greatest("slice", "other").alias("high"))
    )


def _near_passages(docs: DataFrame) -> DataFrame:
    rows, blocks = dealt(docs, PART_BYTES)
    parts = rows.groupBy("part")
    shared = parts.applyInArrow(_list_signatures(blocks), ANCHORS).groupBy("block").applyInArrow(find_shared, SHARED)
    windows = corpus.settle(parts.cogroup(shared.groupBy("part")).applyInArrow(_cut(blocks), WINDOWS), "windows")
    matches = _meetings(windows).groupBy("block", "low", "high").applyInArrow(_compare, MATCHES)
    # Places found from several windows are one passage where they overlap.
    pair = ["part", "doc", "id", "tie", "none", "other_part", "other_doc", "other_id", "other_tie"]
    before = Window.partitionBy(*pair).orderBy("start", "end", "other_start")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    return (
        matches.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
        .withColumn("passage", F.sum("new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*pair, "passage")
        .agg(
            F.min("start").alias("start"), F.max("end").alias("end"),
            F.min(F.struct("start", "other_start")).other_start.alias("other_start"), F.min("similarity").alias("similarity"),
        )
        .withColumn("doc_id", F.when(~F.col("none"), F.col("id")))
    )


def find_near_passages(docs: DataFrame) -> DataFrame:
    """Passages of 50 words or more that an earlier document has nearly alike.

    `start` and `end` count words of `doc_id`, `other_start` those of `other_id`, a
    document with the same passage that comes earlier by id. `similarity` is the least
    that was found along the passage, 0.8 or more. Of a passage that many documents share,
    not all pairs are listed, but enough to connect all of them, and each document but
    the first has one with an earlier one. Where a text repeats one string over and over,
    only the ends of that stretch may be listed. Null and empty texts have no passages; rows
    that share an id are documents of their own; rows without one come last, as
    `other_id` with the largest long. Further columns are ignored.
    """
    return _near_passages(docs).select("doc_id", "start", "end", "other_id", "other_start", "similarity")


def group_by_passages(docs: DataFrame) -> DataFrame:
    """Each document with its `passages` that an earlier one has nearly alike, and its `class_id`.

    Documents that share a passage, directly or through others, are one class, named by
    its smallest `doc_id`. A document without such a passage is a class of its own.
    """
    found = corpus.settle(_near_passages(docs), "near-passages")
    node, other = F.xxhash64("id", "tie"), F.xxhash64("other_id", "other_tie")
    classes = connected_components(found.select(node.alias("a"), other.alias("b")))
    passages = found.groupBy(node.alias("node")).agg(
        F.array_sort(F.collect_set(F.struct("start", "end", "other_id", "other_start", "similarity"))).alias("passages")
    )
    rows = docs.select("doc_id", F.xxhash64(F.coalesce("doc_id", F.lit(LAST)), F.xxhash64(F.coalesce("text", F.lit("")))).alias("node"))
    members = rows.join(classes, "node")
    names = members.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    classes = classes.join(names, "component").select("node", "class_id")
    none = F.array().cast(passages.schema["passages"].dataType)
    return rows.join(classes, "node", "left").join(passages, "node", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("passages", none).alias("passages")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the passages it shares, nearly alike, with earlier ones, and the class that these make."""
    return group_by_passages(corpus.documents(spark, folder))
