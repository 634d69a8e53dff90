"""Chat conversations as training text, with a round trip through a parser.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Control
strings in the content would open or close turns for a model, even where a parser
can still tell them apart, so they are always escaped: a backslash goes after
their ``<``, and one that already had backslashes gets one more.  Reading removes
exactly what writing added.  The rendered text is parsed again and compared with
the source, and a conversation that differs is refused.

Everything is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|im_(start|sep|end)\|>", r"<\\$1|im_$2|>")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|im_(start|sep|end)\|>", r"<$1|im_$2|>")


def render(turns: Column) -> Column:
    marked = F.transform(
        turns, lambda t: F.concat(F.lit(START), escape(t["role"]), F.lit(SEPARATOR), escape(t["text"]), F.lit(END))
    )
    return F.array_join(marked, "")


def _parts(formatted: Column) -> Column:
    """What stands before each end mark: a start mark, role, separator and text."""
    parts = F.split(formatted, r"<\|im_end\|>")
    return F.slice(parts, F.lit(1), F.size(parts) - 1)


def _role(part: Column) -> Column:
    return F.substring_index(part, SEPARATOR, 1).substr(F.lit(len(START) + 1), F.length(part))


def _text_start(part: Column) -> Column:
    """Characters of a part before its text."""
    return F.length(F.substring_index(part, SEPARATOR, 1)) + len(SEPARATOR)


def parse(formatted: Column) -> Column:
    """The turns of a formatted text, unescaped."""
    return F.transform(
        _parts(formatted),
        lambda p: F.struct(
            unescape(_role(p)).alias("role"),
            unescape(p.substr(_text_start(p) + 1, F.length(p))).alias("text"),
        ),
    )


def loss_spans(formatted: Column) -> Column:
    """Where the assistant's texts stand in a formatted text: ``start`` (from 0) and ``length`` in characters."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        span = F.struct(
            (state["at"] + _text_start(part)).alias("start"), (F.length(part) - _text_start(part)).alias("length")
        )
        spans = F.when(_role(part) == LOSS_ROLE, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct((state["at"] + F.length(part) + len(END)).alias("at"), spans.alias("spans"))

    return F.aggregate(_parts(formatted), empty, step, lambda state: state["spans"])


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One training text per conversation, with the loss mask over the assistant's turns.

    Takes rows of ``conv_id``, ``turn``, ``role`` and ``text``; returns
    ``conv_id``, ``formatted`` and ``loss`` (spans).  Rows are ordered by
    ``turn``, rows without one first, and equal turns by role and text.  A null
    role or text is empty, repeated rows are repeated turns, and rows without a
    ``conv_id`` form one conversation.  Other columns are ignored.
    """
    row = F.struct(
        F.col("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    turns = F.transform(F.array_sort("rows"), lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text")))
    source = conversations.groupBy("conv_id").agg(F.collect_list(row).alias("rows")).select("conv_id", turns.alias("turns"))
    rendered = source.withColumn("formatted", render(F.col("turns")))
    failed = F.raise_error(F.lit("a conversation does not survive its round trip"))
    formatted = F.when(parse(F.col("formatted")) == F.col("turns"), F.col("formatted")).otherwise(failed)
    return rendered.select("conv_id", formatted.alias("formatted")).withColumn("loss", loss_spans(F.col("formatted")))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``conv_id``, ``turns`` and ``loss_text`` (what the loss mask covers, unescaped) read from formatted texts."""
    covered = F.transform(
        "loss", lambda s: unescape(F.col("formatted").substr(s["start"] + 1, s["length"]))
    )
    return formatted.select(
        "conv_id", "formatted", parse(F.col("formatted")).alias("turns"), F.array_join(covered, "").alias("loss_text")
    )
