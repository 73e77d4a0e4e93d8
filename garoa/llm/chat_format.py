"""Chat transcripts as training text, checked by reading them back.

A turn is written as ``<|im_start|>role``, a line break, the text, ``<|im_end|>``
and a line break. Each turn is first written as it is and read back by
`read_turns`. Where the reader does not recover the same role and text, the
text holds control strings; it is then escaped, which always reads back:

* ``<`` followed by any number of backslashes and ``|`` gets one more backslash,
  and the reader takes one away. No escaped text holds ``<|``.
* Roles are percent-encoded, which leaves plain words as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.when(F.contains(text, F.lit("\\|")), F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")).otherwise(text)


def write_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"), text, F.lit(END + "\n"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""

    def read(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        body = F.substring_index(F.substr(piece, F.length(role) + 2), END, 1)
        return F.struct(F.url_decode(role).alias("role"), unescape(body).alias("text"))

    pieces = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), read)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per `conv_id`: `formatted`, its `n_turns`, and the spans to learn from.

    `loss_spans` holds the start and end (code points, end exclusive) of each
    assistant text inside `formatted`. Turns follow column `turn`, nulls first;
    repeated numbers are ordered by role and text. Null roles and texts are
    empty, rows without a `conv_id` make one conversation, and an empty table
    gives an empty result. Further columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    plain = write_turn(F.col("role"), F.col("text"))
    same = F.when(F.contains("text", F.lit("<")), read_turns(plain) == F.array(F.struct("role", "text")))
    rows = rows.withColumn(
        "written",
        F.when(F.coalesce(same, F.lit(True)), plain).otherwise(write_turn(F.col("role"), escape(F.col("text")))),
    )
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    stop = F.sum(F.length("written").cast("long")).over(before)
    head = F.length(F.lit(START)) + F.length(F.url_encode("role")) + 1
    rows = rows.select(
        "conv_id",
        F.struct(
            F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).alias("at"),
            "written",
            F.when(
                F.col("role") == LEARNED_ROLE,
                F.struct(
                    (stop - F.length("written") + head).alias("start"), (stop - len(END) - 1).alias("end")
                ),
            ).alias("span"),
        ).alias("part"),
    )
    parts = F.array_sort(F.collect_list("part"))
    return (
        rows.groupBy("conv_id")
        .agg(parts.alias("parts"))
        .select(
            "conv_id",
            F.size("parts").cast("long").alias("n_turns"),
            F.array_join("parts.written", "").alias("formatted"),
            F.array_compact("parts.span").alias("loss_spans"),
        )
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what a reader recovers from formatted conversations, to compare with their sources."""
    told = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    cut = F.transform(
        "loss_spans",
        lambda s: unescape(F.substr("formatted", (s.start + 1).cast("int"), (s.end - s.start).cast("int"))),
    )
    return formatted.select("conv_id", "formatted", told.alias("told"), F.array_join(cut, "").alias("learned")).select(
        "conv_id",
        F.size("told").cast("long").alias("n_turns"),
        F.sha2(F.array_join("told", "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
