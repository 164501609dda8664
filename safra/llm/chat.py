"""Conversations as training text with a loss mask, and the way back.

    <|im_start|>user
    first message<|im_sep|>second message<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

Adjacent turns of one role share a block and stay apart by a separator. A
control string inside a text gets a backslash between ``<`` and ``|`` (and one
more where there are some already), so that no text can open or close a turn and
every text can be read back.

Results for odd rows: a null text or role counts as empty; a line break in a role
becomes a space; turns that share a
number follow each other by role, then text; a repeated row is a turn of its own.
A conversation is one output row, so it has to fit in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def formatted_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """(conv_id, segments, formatted) for `turns` (conv_id, turn, role, text).

    The texts of `segments` (text, loss) in a row are `formatted`; loss is true for
    what the model is trained on: the texts of `trained_role`.
    """
    rows = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), escaped(F.coalesce("text", F.lit(""))).alias("text")))
    ).alias("turns"))
    same = "get(turns, i - 1).role <=> turn.role"
    following = "get(turns, i + 1).role <=> turn.role"
    # A turn opens a block, or continues that of the turn before it, and closes it, or leaves it open.
    segments = F.expr(f"""flatten(transform(turns, (turn, i) -> array(
        struct(if(i > 0 and {same}, '{SEPARATOR}',
                  concat('{START}', replace(turn.role, '\\n', ' '), '\\n')) as text, false as loss),
        struct(turn.text as text, turn.role = '{trained_role}' as loss),
        struct(if({following}, '', '{END[:-1]}\\n') as text, false as loss))))""")
    return rows.select("conv_id", segments.alias("segments")) \
        .withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, in order."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda b: b != "")
    return F.flatten(F.transform(blocks, lambda b: F.transform(
        F.split(F.regexp_replace(b, r"\A[^\n]*\n", ""), r"<\|im_sep\|>"),
        lambda text: F.struct(F.regexp_extract(b, r"\A<\|im_start\|>([^\n]*)\n", 1).alias("role"),
                              unescaped(text).alias("text")))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats `turns` and digests what the result says: its turns, and the text under its loss mask."""
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    read = formatted_conversations(turns).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), F.array_join(trained, "").alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars")
