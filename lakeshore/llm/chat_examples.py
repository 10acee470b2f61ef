"""Chat training examples: one per assistant turn, with every earlier turn as its context.

A formatted turn is

    <|im_start|>ROLE
    TEXT<|im_end|>

with a line feed behind it. Control strings inside a text (these, and the `<s>`, `</s>`, `[INST]`,
`[/INST]` of other templates) get a backslash behind their first character, so that a tokenizer
can't take them for markup; `unescape` removes it. A role is written with %, < and line feeds in
percent notation.

Null texts and roles count as empty. Turns are ordered by turn number, then role and text; repeated
rows are turns of their own. A conversation is one row while it is formatted: its last example
holds all of it anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TARGET = "assistant"
#: What follows the first character of a control string.
CONTROL_REST = r"(?=\|im_start\|>|\|im_end\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*+)" + CONTROL_REST, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)\\" + CONTROL_REST, "$1")


def write_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("<"), F.lit("%3C"))


def read_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%3C"), F.lit("<")), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conversation, example, formatted, loss_start, loss_chars) from rows of turns.

    `example` numbers the turn, from 0, that the example ends with. Of `formatted`, only the
    loss_chars code points from loss_start (from 0) on are trained: the assistant's reply. Turns after
    the last reply, or a conversation without one, end in an example with no trainable text
    (loss_start null), so that every turn can be read back.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.coalesce(F.col(text), F.lit("")).alias("text"),
        ).alias("said"),
    )
    head = F.concat(F.lit(START), write_role(F.col("said.role")), F.lit("\n"))
    written = F.struct(
        "said",
        (F.col("said.role") == TARGET).alias("reply"),
        F.char_length(head).cast("long").alias("head_chars"),
        F.char_length(escape(F.col("said.text"))).cast("long").alias("text_chars"),
        F.concat(head, escape(F.col("said.text")), F.lit(END)).alias("piece"),
    )
    whole = rows.select("conversation", written.alias("t")).groupBy("conversation").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    ends = whole.select("conversation", "turns", F.posexplode("turns").alias("example", "last")).where(F.col("last.reply") | (F.col("example") == F.size("turns") - 1))
    context = F.array_join(F.transform(F.slice("turns", 1, F.col("example")), lambda t: t["piece"]), "")
    return ends.select("conversation", "example", "last", context.alias("context")).select(
        F.col("conversation").alias(conversation),
        F.col("example").cast("long").alias("example"),
        F.concat("context", "last.piece").alias("formatted"),
        F.when(F.col("last.reply"), F.char_length("context") + F.col("last.head_chars")).alias("loss_start"),
        F.when(F.col("last.reply"), F.col("last.text_chars")).otherwise(F.lit(0).cast("long")).alias("loss_chars"),
    )


def read_turns(formatted: Column) -> Column:
    """array<struct(role, text)>: the turns of a formatted example."""
    pieces = F.slice(F.split(formatted, r"<\|im_end\|>\n"), 1, F.greatest(F.size(F.split(formatted, r"<\|im_end\|>\n")) - 1, F.lit(0)))

    def turn(piece: Column) -> Column:
        feed = F.locate("\n", piece)
        return F.struct(
            read_role(F.substring(piece, F.lit(len(START) + 1), feed - len(START) - 1)).alias("role"),
            unescape(F.substring(piece, feed + 1, F.char_length(piece))).alias("text"),
        )

    return F.transform(pieces, turn)


def read_reply(formatted: Column, loss_start: Column, loss_chars: Column) -> Column:
    """The trained text of an example, as it was said; null where nothing is trained."""
    return unescape(F.substring(formatted, (loss_start + 1).cast("int"), loss_chars.cast("int")))


def summarise_conversations(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What the formatted examples hold, read back from them: one row per conversation."""
    read = examples.select(
        F.col(conversation).alias("conversation"),
        "example",
        F.char_length("formatted").cast("long").alias("chars"),
        read_reply(F.col("formatted"), F.col("loss_start"), F.col("loss_chars")).alias("reply"),
        F.col("formatted"),
    )
    return (
        read.groupBy("conversation")
        .agg(
            F.max_by("formatted", "example").alias("whole"),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("example", "reply")))), lambda x: x["reply"]), "").alias("replies"),
            F.sum("chars").alias("formatted_chars"),
        )
        .withColumn("turns", read_turns(F.col("whole")))
        .select(
            F.col("conversation").alias(conversation),
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
            F.char_length("replies").cast("long").alias("loss_chars"),
            F.sha2("replies", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
