"""Reading the corpus tables, and the small helpers that its operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from garoa.session import work_dir
from garoa.sources.tables import table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Text handled at once inside a task, so that arrays over its words stay small.
SLICE_BYTES = 4 << 20
#: The same where a task needs many arrays over words or bytes at a time.
SMALL_SLICE_BYTES = 1 << 20


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


class Workspace:
    """Inside `with`, it notes the tables that `settle` writes, so that `clear` can delete them."""

    open: list[Workspace] = []

    def __init__(self):
        self.tables: list[str] = []

    def __enter__(self) -> Workspace:
        self.open.append(self)
        return self

    def __exit__(self, *error) -> None:
        self.open.remove(self)

    def clear(self, spark: SparkSession) -> None:
        """Deletes the noted tables. What was computed from them must be stored by now."""
        while self.tables:
            table = spark._jvm.org.apache.hadoop.fs.Path(self.tables.pop())
            table.getFileSystem(spark._jsc.hadoopConfiguration()).delete(table, True)


def settle(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """`df` written once to the shared working folder and read back.

    Cuts the lineage: later steps reread the table instead of computing it
    again, and a lost executor costs only the tasks it was running. `by` names a
    column of few values that later steps select by.
    """
    path = work_dir(df.sparkSession, name)
    for workspace in Workspace.open:
        workspace.tables.append(path)
    df.write.option("compression", "zstd").parquet(path, partitionBy=by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """`text` with A-Z lower-cased and every other character as it is; null is empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def whole_row(df: DataFrame) -> Column:
    """All columns of `df` as one struct, safe from clashes with added columns."""
    return F.struct(*[F.col(f"`{c.replace('`', '``')}`") for c in df.columns])


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of about `most` bytes with the position each starts at; null texts are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        used = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, used + most, "right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and the number of words in each text.

    Words are runs of anything but ASCII white space.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words, parents = lists.flatten(), pc.list_parent_indices(lists)
    filled = pc.not_equal(words, "")
    parents = parents.filter(filled).to_numpy()
    return words.filter(filled), np.bincount(parents, minlength=len(texts))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts, with the end as the last entry."""
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    return data, ends - ends[0]


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _words_each(texts: pa.Array) -> np.ndarray:
    data, ends = text_bytes(texts)
    word = ~_SPACE[data]
    starts = word.copy()
    starts[1:] &= ~word[:-1]
    first = ends[:-1][ends[1:] > ends[:-1]]
    starts[first] = word[first]
    return np.diff(np.concatenate([[0], np.cumsum(starts)])[ends])


@F.arrow_udf(LongType())
def count_words(texts: pa.Array) -> pa.Array:
    """Runs of anything but ASCII white space; null texts have none."""
    counts = [np.zeros(0, np.int64), *(_words_each(part) for _, part in text_slices(texts, SMALL_SLICE_BYTES))]
    return pa.array(np.concatenate(counts), pa.int64())
