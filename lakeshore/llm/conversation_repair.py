"""Least-cost repair of chat conversations by weighted interval parsing.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn, told
apart by the first letter of the role. Every turn of a broken one is kept (K), given the role user or
assistant (R) or deleted (D), and empty turns can be inserted anywhere (I). Turns without visible text
and repeated ones must go. The audit is the string of these letters; of equally cheap ones the least
by ASCII counts.

The repair grammar in Chomsky normal form has a symbol for each pair of states before and after a
span of turns, and the rules (p, r) -> (p, q) (q, r). The cell of a span holds the least (cost, audit)
of each symbol. Insertions are closed over around every turn. Since each pair of states is a symbol,
any one split of a span gives its whole cell. So spans are combined bottom-up, at doubling lengths,
and a long conversation is parsed in pieces by many tasks.

Turns are ordered by turn number, nulls first, then by role and text digest. Null roles and texts
count as empty, a null conversation id as one conversation.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from lakeshore.operators.sequence import sequence_rows

INVISIBLE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 2, 3, 2, 1
#: State 0 is the start; in the others, the last turn was the system's (1), a user's (2), an assistant's (3).
FOLLOWING = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
ENDS = (0, 3)
SYMBOLS = [(p, r) for p in range(4) for r in range(4)]
CELL = ArrayType(StructType().add("cost", LongType()).add("audit", StringType()))
SURVIVING = ArrayType(StructType().add("seq", IntegerType()).add("role", StringType()))
#: Turns, and later cells, that one task combines for a piece of a conversation.
SPAN = 64

Cell = dict[tuple[int, int], tuple[int, str]]


def add(cell: Cell, symbol: tuple[int, int], cost: int, audit: str) -> None:
    if symbol not in cell or (cost, audit) < cell[symbol]:
        cell[symbol] = (cost, audit)


def join_cells(left: Cell, right: Cell) -> Cell:
    out: Cell = {}
    for (p, q), (cost, audit) in left.items():
        for (middle, r), (more, rest) in right.items():
            if middle == q:
                add(out, (p, r), cost + more, audit + rest)
    return out


def insertions() -> Cell:
    """The cheapest inserted turns that lead from one state to another."""
    cell: Cell = {(p, p): (0, "") for p in range(4)}
    step = dict(cell)
    for (p, letter), q in FOLLOWING.items():
        if letter != "s":
            add(step, (p, q), INSERT, "I")
    while (wider := join_cells(cell, step)) != cell:
        cell = wider
    return cell


INSERTED = insertions()


def turn_cell(initial: str, fault: str) -> Cell:
    """The cell of one turn with insertions around it; fault is x (must go), ! (unfinished) or a full stop."""
    cell: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    if fault != "x":
        extra = UNFINISHED if fault == "!" else 0
        for (p, letter), q in FOLLOWING.items():
            if letter == initial:
                add(cell, (p, q), KEEP + extra, "K")
            if letter != "s":
                add(cell, (p, q), REROLE + extra, "R")
    return join_cells(join_cells(INSERTED, cell), INSERTED)


TURN_CELLS = {initial + fault: turn_cell(initial, fault) for initial in "sua?" for fault in "x!."}


def combine(cells: list[Cell]) -> Cell:
    """The cell of the whole span, from cells of spans that follow each other."""
    while len(cells) > 1:
        cells = [join_cells(cells[i], cells[i + 1]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0] if cells else INSERTED


def written(cells: list[Cell]) -> pa.Array:
    return pa.array([[dict(zip(("cost", "audit"), c[s])) if s in c else None for s in SYMBOLS] for c in cells], to_arrow_type(CELL))


@F.arrow_udf(CELL)
def parse_turns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Cells of pieces, each given as two letters a turn: initial and fault."""
    for batch in batches:
        yield written([combine([TURN_CELLS[marks[i : i + 2]] for i in range(0, len(marks), 2)]) for marks in batch.to_pylist()])


@F.arrow_udf(CELL)
def parse_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Cells of longer pieces, each given as the cells of its parts in order."""
    for batch in batches:
        yield written([combine([{s: (x["cost"], x["audit"]) for s, x in zip(SYMBOLS, part) if x} for part in parts]) for parts in batch.to_pylist()])


@F.arrow_udf(SURVIVING)
def surviving_turns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """What an audit leaves, in order: the turn's number (null if inserted) and its new role (null if kept)."""
    for batch in batches:
        out = []
        for audit in batch.to_pylist():
            left, seq = len(audit) - audit.count("D"), 0
            turns = []
            for letter in audit:
                seq += letter != "I"
                if letter != "D":
                    left -= 1  # the last is an assistant's
                    turns.append({"seq": None if letter == "I" else seq, "role": None if letter == "K" else "user" if left % 2 else "assistant"})
            out.append(turns)
        yield pa.array(out, to_arrow_type(SURVIVING))


def in_order(column: str, by: str = "seq") -> Column:
    return F.transform(F.array_sort(F.collect_list(F.struct(by, column))), lambda x: x[column])


class Repair:
    """The repair of all conversations of `turns`: `conversations` has a row for each, `repaired()` their turns."""

    def __init__(self, turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"):
        self.name = conversation
        said = turns.select(
            F.col(conversation).alias("conversation"),
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.coalesce(F.col(text), F.lit("")).alias("text"),
        )
        last = F.substring(F.rtrim("text", F.lit(INVISIBLE)), -1, 1)
        marked = said.select("conversation", "turn", "role", F.sha2("text", 256).alias("digest"), last.alias("last"))
        numbered = sequence_rows(marked, ["conversation"], ["turn", "role", "digest"]).checkpoint()
        self.texts = said.select("conversation", "role", F.sha2("text", 256).alias("digest"), "text")
        self.rows = self._with_faults(numbered).checkpoint()
        self.conversations = self._parsed().checkpoint()

    def _with_faults(self, numbered: DataFrame) -> DataFrame:
        first = numbered.groupBy("conversation", "role", "digest").agg(F.min("seq").alias("first"))
        first = first.select(F.col("conversation").alias("of"), F.col("role").alias("by"), F.col("digest").alias("said"), "first")
        same = F.col("conversation").eqNullSafe(F.col("of")) & (F.col("role") == F.col("by")) & (F.col("digest") == F.col("said"))
        letter = F.substring("role", 1, 1)
        fault = (
            F.when(F.col("last") == "", "blank")
            .when(F.col("seq") > F.col("first"), "duplicate")
            .when(~F.col("last").isin(".", "!", "?"), "truncated")
        )
        return numbered.join(first, same).select(
            "conversation", "turn", "role", "digest", "seq", fault.alias("fault"), F.when(letter.isin("s", "u", "a"), letter).otherwise("?").alias("initial")
        )

    def _parsed(self) -> DataFrame:
        rows = self.rows
        mark = F.concat("initial", F.when(F.col("fault") == "truncated", "!").when(F.col("fault").isNotNull(), "x").otherwise("."))
        part = F.floor((F.col("seq") - 1) / SPAN).alias("part")
        spans = rows.withColumn("mark", mark).groupBy("conversation", part).agg(F.array_join(in_order("mark"), "").alias("marks"), F.array_join(in_order("initial"), "").alias("initials"))
        spans = spans.select("conversation", "part", "initials", parse_turns("marks").alias("cell"))
        most = rows.agg(F.max("seq")).first()[0] or 0
        while most > SPAN:
            most = -(-most // SPAN)
            spans = spans.checkpoint()
            spans = spans.groupBy("conversation", F.floor(F.col("part") / SPAN).alias("wider")).agg(
                F.array_join(in_order("initials", "part"), "").alias("initials"), in_order("cell", "part").alias("cells")
            ).select("conversation", F.col("wider").alias("part"), "initials", parse_cells("cells").alias("cell"))
        ends = F.array(*[F.col("cell")[SYMBOLS.index((0, end))] for end in ENDS])
        best = F.array_min(F.filter(ends, lambda x: x.isNotNull()))
        parsed = spans.select(
            F.col("conversation").alias("of"),
            best.alias("best"),
            (F.length("initials") - 1 - F.regexp_count("initials", F.lit("(?=su|ua|au)"))).cast("long").alias("illegal"),
        )
        faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
        turns = rows.groupBy("conversation", "turn").agg(*faults).groupBy("conversation").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"),
            *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")],
        )
        return turns.join(parsed, F.col("conversation").eqNullSafe(F.col("of"))).select(
            F.col("conversation").alias(self.name), "gaps", "blank", "duplicate", "truncated", "illegal", "best.cost", "best.audit"
        )

    def repaired(self) -> DataFrame:
        """(conversation id, position, role, text): the turns after repair, positions from 0."""
        left = self.conversations.select(F.col(self.name).alias("of"), F.posexplode(surviving_turns("audit")).alias("position", "kept"))
        left = left.select("of", "position", F.col("kept.seq").alias("at"), F.col("kept.role").alias("given"))
        rows = self.rows.where("fault IS NULL OR fault = 'truncated'").select("conversation", "seq", "role", "digest")
        named = left.join(rows, F.col("of").eqNullSafe(F.col("conversation")) & (F.col("at") == F.col("seq")), "left").select(
            "of", "position", F.coalesce("given", "role").alias("new_role"), F.col("role").alias("old_role"), F.col("digest").alias("wanted")
        )
        texts = self.texts.groupBy("conversation", "role", "digest").agg(F.first("text").alias("text"))
        same = F.col("of").eqNullSafe(F.col("conversation")) & (F.col("old_role") == F.col("role")) & (F.col("wanted") == F.col("digest"))
        return named.join(texts, same, "left").select(F.col("of").alias(self.name), "position", F.col("new_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
