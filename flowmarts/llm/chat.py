"""Chat formatting for fine-tuning, with column functions only.

A conversation becomes one text::

    <|im_start|>user
    first text<|im_next|>next text of the same role<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

Neighbouring turns of one role share a block. Control strings that a text contains are escaped
by a backslash after ``<``, so no text can end a turn or start another, and reading back gives
the original texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>"
#: Stands for a line feed inside a role name, where a line feed ends the name.
LINE = "<|im_line|>"


def escape(text: Column) -> Column:
    """``text`` without control strings: every ``<|`` gets a backslash, ``<\\|`` one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` with ``segments``: an array of (``text``, ``loss``) whose texts
    joined are the formatted conversation, and of which only those with ``loss`` are trained on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn``
    (null first), ties by role and text. Null roles and texts count as empty; a null ``conv_id``
    is a conversation of its own. Repeated rows are repeated turns.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))
    rows = F.col("rows")

    def block(row: Column, i: Column) -> Column:
        role = row["role"]
        opens = F.coalesce(F.get(rows, i - 1)["role"] != role, F.lit(True))
        closes = F.coalesce(F.get(rows, i + 1)["role"] != role, F.lit(True))
        head = F.when(opens, F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(LINE)), F.lit("\n")))
        part = {False: head.otherwise(NEXT), True: escape(row["text"]), None: F.when(closes, END + "\n").otherwise("")}
        return F.array(*(F.struct(text.alias("text"), (role == trained_role if kind else F.lit(False)).alias("loss"))
                         for kind, text in part.items()))

    return chats.select("conv_id", F.flatten(F.transform(rows, block)).alias("segments"))


def formatted_text(segments: str = "segments") -> Column:
    """The formatted conversation."""
    return F.array_join(F.col(segments)["text"], "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (``role``, ``text``)."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)

    def turns(block: Column) -> Column:
        role = unescape(F.replace(F.substring_index(block, "\n", 1), F.lit(LINE), F.lit("\n")))
        body = F.substring_index(F.substring(block, F.instr(block, "\n") + 1, F.length(block)), END, 1)
        return F.transform(F.split(body, r"<\|im_next\|>"),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe what reading them back gives: number and digest of
    the turns, length and digest of the text trained on, and length of the formatted text."""
    chats = format_chats(turns).select("conv_id", "segments", formatted_text().alias("formatted"))
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = chats.select("conv_id", read_turns(F.col("formatted")).alias("turns"), trained.alias("trained"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(joined, 256).alias("turns_sha256"), F.length("trained").cast("long").alias("loss_chars"),
                       F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")
