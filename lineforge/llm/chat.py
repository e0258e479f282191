"""Chat formatting that can be read back.

A conversation is rendered with a marker before and after each turn. A small
deterministic parser reads the rendered text again, and the recovered turns are
compared with the source. Where they differ, because a text or role holds the
markers themselves, that content is escaped and rendered again. One more sign
inside a marker is enough for any text to come back, also one that holds escaped
markers. Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|im_line|>"
_MARKER = r"<\|(~*im_(?:start|end|line)\|>)"
_ESCAPED = r"<\|~(~*im_(?:start|end|line)\|>)"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, _MARKER, "<|~$1")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "<|$1")


def render(turns: Column, escaped: bool) -> Column:
    """One text for an array of (role, text). Escaped roles stay on one line."""
    def one(turn: Column) -> Column:
        role, text = turn["role"], turn["text"]
        if escaped:
            role, text = F.replace(_escape(role), F.lit("\n"), F.lit(LINE)), _escape(text)
        return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))

    return F.array_join(F.transform(turns, one), "")


def parse(formatted: Column) -> Column:
    """The turns (role, text, rest) of a rendered text. ``rest`` is what stands
    between the end of a turn and the next one; it is a line break unless the
    text holds markers that are not escaped."""
    def one(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        body = F.substr(piece, F.length(head) + 2)
        text = F.substring_index(body, END, 1)
        return F.struct(
            _unescape(F.replace(head, F.lit(LINE), F.lit("\n"))).alias("role"),
            _unescape(text).alias("text"),
            F.substr(body, F.length(text) + len(END) + 1).alias("rest"),
        )

    pieces = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), one)


def format_chats(turns: DataFrame) -> DataFrame:
    """``turns`` holds conv_id, turn, role and text; other columns are ignored.

    Returns per conversation: conv_id, formatted, turns (role and text as read
    back from ``formatted``) and identical (whether they equal the source, which
    holds for every input). Turns stand by number, then role and text; repeated
    rows stay. A missing role or text counts as empty, and a missing turn number
    comes first. A conversation is one row, so it has to fit into memory as its
    formatted text does."""
    row = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    source = F.transform(F.sort_array(F.collect_list(row)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"), F.lit("\n").alias("rest")))
    whole = turns.groupBy("conv_id").agg(source.alias("source"))
    plain = whole.withColumn("plain", render(F.col("source"), escaped=False))
    safe = F.when(parse(F.col("plain")) == F.col("source"), F.col("plain")).otherwise(render(F.col("source"), escaped=True))
    read = plain.withColumn("formatted", safe).withColumn("read", parse(F.col("formatted")))
    return read.select(
        "conv_id",
        "formatted",
        F.transform("read", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"),
        (F.col("read") == F.col("source")).alias("identical"),
    )


def chat_digests(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Digests of every formatted conversation as read back from its text: turns,
    and the text under the loss mask, which is what ``trained_role`` says."""
    done = format_chats(turns)
    learnt = F.array_join(F.transform(F.filter("turns", lambda t: t["role"] == trained_role), lambda t: t["text"]), "")
    everything = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.withColumn("learnt", learnt).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(everything, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "identical",
    )
