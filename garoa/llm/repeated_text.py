"""Removing long strings that an earlier document already has.

A suffix array over a whole corpus can't be built in one place, so texts are cut
into passages such that equal strings meet. For every string of `LENGTH` bytes,
the smallest hash among its short substrings depends on the string alone.
Neighbouring strings mostly share it, and make one passage. First the hashes alone
are shuffled, to find those that several documents have; then only passages with
such a hash travel, to the block that it names. Passages that are identical are settled at
once: the smallest document keeps its copy.

Within a block, the suffixes of the passages left, in document order, are sorted
by their first `LENGTH` bytes. Among equal ones the smallest document has the
earlier match, and each suffix with such a match marks its bytes for removal. How
long a match is beyond `LENGTH` bytes is not computed, as removal doesn't need it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garoa.llm import corpus
from garoa.llm.corpus import text_bytes

LENGTH = 50
#: Bytes of the substrings whose smallest hash sorts strings into blocks.
ANCHOR = 16
BLOCK_BYTES = 4 << 20
#: Suffixes sorted at once.
SORTED = 400_000

ANCHORS = "part int, block int, keys binary, several binary"
SHARED = "part int, block int, keys binary"
PASSAGES = "part int, block int, ids binary, docs binary, starts binary, counts binary, keys binary, texts binary"
SPANS = "part int, docs binary, starts binary, ends binary"


def _eights(data: np.ndarray) -> np.ndarray:
    """A view of `data` as numbers of eight bytes, one from each place on but the last seven."""
    return np.ndarray(max(0, len(data) - 7), "<u8", np.ascontiguousarray(data), strides=(1,))


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(31)
    return x * np.uint64(0xBF58476D1CE4E5B9)


def smallest_anchors(data: np.ndarray) -> np.ndarray:
    """For each string of `LENGTH` bytes in `data`, the smallest hash of a substring of `ANCHOR` bytes."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64)
    eight = _eights(data)
    low = _mix(_mix(eight[:-8]) ^ eight[8:])
    width, have = LENGTH - ANCHOR + 1, 1
    while have < width:
        step = min(have, width - have)
        low = np.minimum(low[:-step], low[step:])
        have += step
    return low


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The pieces of `data` from `starts` on with `sizes`, in a row."""
    before = np.cumsum(sizes) - sizes
    places = np.repeat((starts - before).astype(np.int32), sizes)
    places += np.arange(len(places), dtype=np.int32)
    return data[places]


def _pieces(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _smallest_owner(codes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each passage, the smallest document that has the same one."""
    low = np.full(codes.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(low, codes, ids)
    return low[codes]


def sorted_texts(docs: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The documents of a part in a fixed order, with their bytes in a row and where each starts."""
    docs = docs.sort_by([("id", "ascending"), ("tie", "ascending")]).combine_chunks()
    texts = docs["text"].combine_chunks()
    data, ends = text_bytes(texts if isinstance(texts, pa.Array) else pa.array([], pa.string()))
    return docs, data, ends


def _runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of strings, document and anchor of each run of strings with the same anchor."""
    low = smallest_anchors(data)
    doc = np.repeat(np.arange(len(ends) - 1, dtype=np.int32), np.diff(ends))[: len(low)]
    whole = np.arange(len(low)) + LENGTH <= ends[doc + 1]
    new = np.ones(len(low), bool)
    new[1:] = (low[1:] != low[:-1]) | (doc[1:] != doc[:-1]) | (whole[1:] != whole[:-1])
    starts = np.flatnonzero(new)
    counts = np.diff(starts, append=len(low))
    real = whole[starts]
    starts, counts = starts[real], counts[real]
    return starts, counts, doc[starts], low[starts]


def placed(anchors: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each anchor, and what tells it apart there."""
    return (anchors % np.uint64(blocks)).astype(np.int32), (anchors >> np.uint64(32)).astype(np.uint32)


def list_anchors(part: int, anchors: np.ndarray, ids: np.ndarray, blocks: int) -> pa.Table:
    """The distinct anchors of a part by block, and whether several of its documents, `ids`, have them."""
    order = np.argsort(anchors, kind="stable")
    known, first = np.unique(anchors[order], return_index=True)
    several = np.minimum.reduceat(ids[order], first) < np.maximum.reduceat(ids[order], first) if len(known) else known
    block, key = placed(known, blocks)
    order = np.argsort(block, kind="stable")
    edges = np.searchsorted(block[order], np.arange(blocks + 1))
    rows = [
        {"part": part, "block": b, "keys": key[own].tobytes(), "several": several[own].astype(bool).tobytes()}
        for b in np.flatnonzero(np.diff(edges)).tolist()
        for own in [order[edges[b] : edges[b + 1]]]
    ]
    return pa.Table.from_pylist(rows, schema=_anchor_type)


def _list_anchors(blocks: int):
    """The anchors of a part, and whether several of its documents have them."""

    def make(docs: pa.Table) -> pa.Table:
        part = docs["part"][0].as_py()
        docs, data, ends = sorted_texts(docs)
        _, _, doc, anchors = _runs(data, ends)
        return list_anchors(part, anchors, docs["id"].to_numpy()[doc], blocks)

    return make


def find_shared(table: pa.Table) -> pa.Table:
    """Of the anchors of one block, those that more than one document has, for each part."""
    parts = [np.frombuffer(x, np.uint32) for x in table["keys"].to_pylist()]
    several = np.concatenate([np.frombuffer(x, bool) for x in table["several"].to_pylist()])
    _, code, found = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    found[code[several]] = 2
    shared = np.split(found[code] > 1, np.cumsum([len(x) for x in parts])[:-1])
    keys = [own[hit].tobytes() for own, hit in zip(parts, shared)]
    return pa.table({"part": table["part"], "block": table["block"], "keys": pa.array(keys, pa.binary())})


def _cut(blocks: int):
    """Passages of a part that others may have too; further copies inside the part travel without their text."""

    def make(docs: pa.Table, shared: pa.Table) -> pa.Table:
        if not docs.num_rows or not shared.num_rows:
            return _passage_type.empty_table()
        part = docs["part"][0].as_py()
        docs, data, ends = sorted_texts(docs)
        starts, counts, doc, anchors = _runs(data, ends)
        block, key = placed(anchors, blocks)
        full = block.astype(np.uint64) << np.uint64(32) | key
        wanted = [
            np.frombuffer(k, np.uint32) | np.uint64(b) << np.uint64(32)
            for b, k in zip(shared["block"].to_pylist(), shared["keys"].to_pylist())
        ]
        own = np.flatnonzero(np.isin(full, np.concatenate(wanted)))
        own = own[np.argsort(block[own], kind="stable")]
        starts, counts, doc, block, key = (x[own] for x in (starts, counts, doc, block, key))
        sizes = counts + LENGTH - 1
        passages = _gather(data, starts, sizes)
        ids = docs["id"].to_numpy()[doc]
        codes = _pieces(passages, sizes).dictionary_encode().indices.to_numpy()
        later = ids > _smallest_owner(codes, ids)
        edges, offsets = np.searchsorted(block, np.arange(blocks + 1)), np.concatenate([[0], np.cumsum(sizes)])
        values, stay, rows = (ids, doc, starts - ends[doc], counts, key), np.repeat(~later, sizes), []
        for b in np.flatnonzero(np.diff(edges)).tolist():
            inside = slice(edges[b], edges[b + 1])
            text = slice(offsets[inside.start], offsets[inside.stop])
            rows.append(_row(part, b, [x[inside][~later[inside]] for x in values], passages[text][stay[text]]))
        if later.any():
            rows.append(_row(part, part, [x[later] for x in values], passages[:0]))
        return pa.Table.from_pylist(rows, schema=_passage_type)

    return make


_names = ["ids", "docs", "starts", "counts", "keys"]
_kinds = (np.int64, np.int32, np.int32, np.int32, np.uint32)
_anchor_type = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("several", pa.binary())])
_passage_type = pa.schema([("part", pa.int32()), ("block", pa.int32())] + [(n, pa.binary()) for n in [*_names, "texts"]])
_span_type = pa.schema([("part", pa.int32())] + [(n, pa.binary()) for n in ["docs", "starts", "ends"]])


def _row(part: int, block: int, values: list[np.ndarray], texts: np.ndarray) -> dict:
    columns = {n: v.astype(k).tobytes() for n, v, k in zip(_names, values, _kinds)}
    return {"part": part, "block": block, "texts": texts.tobytes()} | columns


def matched_before(data: np.ndarray, suffixes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether the first `LENGTH` bytes of each suffix also start in a smaller document.

    `suffixes` are places in `data`, in the order of their documents, `owner`.
    """
    out = np.zeros(len(suffixes), bool)
    if not len(suffixes):
        return out
    eight = _eights(data)
    mixed = np.zeros(len(suffixes), np.uint64)
    for shift in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        mixed = _mix(mixed ^ eight[suffixes + shift])
    parts = 1 + len(suffixes) // SORTED
    part = (mixed >> np.uint64(20)) % np.uint64(parts)
    rows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    for k in range(parts):
        own = np.flatnonzero(part == k)
        strings = rows[suffixes[own]]
        order = np.argsort(np.ascontiguousarray(strings).view(f"V{LENGTH}").ravel().view(f"S{LENGTH}"), kind="stable")
        strings, own = strings[order], own[order]
        differs = np.ones(len(own), bool)
        differs[1:] = (strings[1:] != strings[:-1]).any(1)
        smallest = owner[own][differs][np.cumsum(differs) - 1]
        out[own] = smallest < owner[own]
    return out


def _joined(rows: list[dict]) -> list[np.ndarray]:
    """The values of all rows, and the part that each comes from."""
    values = [np.concatenate([np.zeros(0, k), *(np.frombuffer(r[n], k) for r in rows)]) for n, k in zip(_names, _kinds)]
    return [*values, np.repeat([r["part"] for r in rows], [len(r["docs"]) // 4 for r in rows]).astype(np.int32)]


def _compare(table: pa.Table) -> pa.Table:
    """Spans of one block of passages that an earlier document has, by part."""
    rows = table.to_pylist()
    _, docs, starts, counts, _, part = _joined([r for r in rows if not r["texts"]])
    found = [(part, docs, starts, starts + counts + LENGTH - 1)]
    rows = [r for r in rows if r["texts"]]
    if rows:
        ids, docs, starts, counts, keys, part = _joined(rows)
        data, sizes = np.concatenate([np.frombuffer(r["texts"], np.uint8) for r in rows]), counts + LENGTH - 1
        del rows
        codes = _pieces(data, sizes).dictionary_encode().indices.to_numpy()
        later = ids > _smallest_owner(codes, ids)
        found.append((part[later], docs[later], starts[later], (starts + sizes)[later]))
        # Other passages meet where they share an anchor; one without company has no earlier match.
        offsets = np.cumsum(sizes, dtype=np.int64) - sizes
        left = np.flatnonzero(~later)
        _, group, members = np.unique(keys[left], return_inverse=True, return_counts=True)
        left = left[members[group] > 1]
        left = left[np.argsort(ids[left], kind="stable")]
        n = counts[left].astype(np.int64)
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        passage = np.repeat(left, n)
        hit = matched_before(data, offsets[passage] + inside, ids[passage])
        edge = np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))
        cuts = np.flatnonzero(hit[1:] & hit[:-1] & (passage[1:] != passage[:-1]))
        begin = np.sort(np.concatenate([np.flatnonzero(edge == 1), cuts + 1]))
        end = np.sort(np.concatenate([np.flatnonzero(edge == -1) - 1, cuts]))
        own = passage[begin]
        found.append((part[own], docs[own], starts[own] + inside[begin], starts[own] + inside[end] + LENGTH))
    part, *values = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(part, kind="stable")
    known, first = np.unique(part[order], return_index=True)
    return pa.Table.from_pylist(
        [
            {"part": p} | {n: v[own].astype(np.int32).tobytes() for n, v in zip(("docs", "starts", "ends"), values)}
            for p, own in zip(known.tolist(), np.split(order, first[1:]))
        ],
        schema=_span_type,
    )


def _remove(docs: pa.Table, spans: pa.Table) -> pa.Table:
    """Texts of one part without the bytes that any span covers."""
    docs, data, ends = sorted_texts(docs)
    cover = np.zeros(len(data) + 1, np.int32)
    for row in spans.to_pylist():
        doc, start, end = (np.frombuffer(row[n], np.int32) for n in ("docs", "starts", "ends"))
        np.add.at(cover, ends[doc] + start, 1)
        np.add.at(cover, ends[doc] + end, -1)
    gone = np.cumsum(cover[:-1]) > 0
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    first = ends[:-1][np.diff(ends) > 0]
    opens[first] = gone[first]
    removed, runs = (np.diff(np.concatenate([[0], np.cumsum(x)])[ends]) for x in (gone, opens))
    kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(ends, ends[1:])]
    return pa.table(
        {
            "doc_id": docs["doc_id"], "n_bytes": np.diff(ends), "n_removed": removed, "n_spans": runs,
            "kept": pa.array(kept, pa.binary()),
        }
    )


def dealt(docs: DataFrame, part_bytes: int) -> tuple[DataFrame, int]:
    """The texts with the `part` each is in, and the number of parts, of about `part_bytes`.

    Rows go by id and text, so those that share an id, or have none, are spread too.
    Only where equal rows alone would fill a part are they numbered; the numbers are
    stored, so that each step finds a row in the same part.
    """
    text = F.coalesce("text", F.lit(""))
    last = F.lit((1 << 63) - 1)
    rows = docs.select("doc_id", F.coalesce("doc_id", last).alias("id"), F.xxhash64(text).alias("tie"), text.alias("text"))
    equal = rows.groupBy("id", "tie").agg(F.sum(F.octet_length("text")).alias("size"), F.count("*").alias("n"))
    # A row takes some room even without text.
    most = F.max(F.when(F.col("n") > 1, F.col("size") + 64 * F.col("n")))
    found = equal.agg(F.sum("size").alias("size"), most.alias("most")).first()
    parts, by = 1 + (found["size"] or 0) // part_bytes, ["id", "tie"]
    if (found.most or 0) > part_bytes:
        rows = corpus.settle(rows.withColumn("number", F.monotonically_increasing_id()), "numbered")
        by.append("number")
    part = F.pmod(F.xxhash64(*by), F.lit(parts)).cast("int")
    return rows.select("doc_id", "id", "tie", "text", part.alias("part")), parts


KEPT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document with the UTF-8 bytes `kept` and how many bytes and runs were removed.

    A byte goes when a string of `LENGTH` bytes that covers it also starts in a
    document with a smaller `doc_id`, judged on the texts as given. Matches never
    cross documents. Null texts are empty; rows without an id come last; rows that
    share an id don't remove each other's text. Further columns are ignored.
    """
    rows, blocks = dealt(docs, BLOCK_BYTES)
    # Each step below groups these rows in the same way, so Spark shuffles the texts once.
    parts = rows.groupBy("part")
    anchors = parts.applyInArrow(_list_anchors(blocks), ANCHORS).groupBy("block").applyInArrow(find_shared, SHARED)
    passages = parts.cogroup(anchors.groupBy("part")).applyInArrow(_cut(blocks), PASSAGES)
    spans = passages.groupBy("block").applyInArrow(_compare, SPANS)
    return parts.cogroup(spans.groupBy("part")).applyInArrow(_remove, KEPT)


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once strings of earlier documents are removed."""
    kept = remove_repeats(corpus.documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
