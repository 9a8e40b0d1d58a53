"""Repair of broken conversations by weighted interval parsing.

A sound conversation is an optional system turn, then pairs of a user and an assistant
turn.  Each row can be kept, given another role or deleted, and empty turns can be
inserted; the cheapest edits win.  The grammar is in Chomsky normal form: its symbols are
(from, to) pairs of the positions in a pair of turns, and (p, r) is made of (p, q) and
(q, r).  A cell holds, for one span of rows and each symbol, the least (cost, audit), with
insertions before and after every row already counted in.

Spans are combined bottom-up by their length.  As any cut of a span serves every symbol,
long conversations are parsed in pieces by many tasks, and the pieces' cells are combined
afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# Positions: start, after a system turn, after a user turn, after an assistant turn.
STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
STATES, ENDS = range(4), (0, 3)
ROLES = {"u": "user", "a": "assistant"}

Cell = dict[tuple[int, int], tuple[int, str]]


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans: the least (cost, audit) of each symbol."""
    found: Cell = {}
    for (p, q), (cost, audit) in left.items():
        for r in STATES:
            if other := right.get((q, r)):
                total = cost + other[0]
                best = found.get((p, r))
                if best is None or total < best[0] or total == best[0] and audit + other[1] < best[1]:
                    found[p, r] = total, audit + other[1]
    return found


def _least(options: list[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    found: Cell = {}
    for symbol, value in options:
        found[symbol] = min(found.get(symbol, value), value)
    return found


@lru_cache(maxsize=1)
def insertions() -> Cell:
    """The cell of no rows: what inserted turns alone can bridge."""
    one = _least([((p, p), (0, "")) for p in STATES]
                 + [((p, q), (INSERT, "I")) for (p, role), q in STEPS.items() if role in ROLES])
    closed = one
    while (longer := combine(closed, one)) != closed:
        closed = longer
    return closed


@lru_cache(maxsize=4096)
def row_cell(initial: str, faulty: bool, truncated: bool) -> Cell:
    """The cell of one row; a ``faulty`` row (blank or a duplicate) can only be deleted."""
    options = [((p, p), (DELETE, "D")) for p in STATES]
    if not faulty:
        extra = TRUNCATED if truncated else 0
        options += [((p, q), (extra, "K")) for (p, role), q in STEPS.items() if role == initial]
        options += [((p, q), (RELABEL + extra, "R")) for (p, role), q in STEPS.items() if role in ROLES]
    return combine(combine(insertions(), _least(options)), insertions())


@dataclass
class Parse:
    """Cells of the spans read so far, each at least twice as long as the next."""

    spans: list[tuple[int, Cell]] = field(default_factory=list)

    def add(self, length: int, cell: Cell) -> None:
        self.spans.append((length, cell))
        while len(self.spans) > 1 and self.spans[-2][0] < 2 * self.spans[-1][0]:
            self._join()

    def _join(self) -> None:
        (n, right), (m, left) = self.spans.pop(), self.spans.pop()
        self.spans.append((m + n, combine(left, right)))

    def whole(self) -> Cell:
        while len(self.spans) > 1:
            self._join()
        return self.spans[0][1] if self.spans else insertions()


PIECE = ("conv_id long, piece int, n_rows long, first_initial string, last_initial string, first_turn long, "
         "last_turn long, n_turns long, illegal long, blank long, duplicate long, truncated long, "
         "symbols array<struct<p int, q int, cost long, audit string>>")
ALLOWED = {"su", "ua", "au"}


def _parse_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation and task: its counts and its cell."""
    schema = pa.schema([
        ("conv_id", pa.int64()), ("piece", pa.int32()), ("n_rows", pa.int64()), ("first_initial", pa.string()),
        ("last_initial", pa.string()), *[(c, pa.int64()) for c in (
            "first_turn", "last_turn", "n_turns", "illegal", "blank", "duplicate", "truncated")],
        ("symbols", pa.list_(pa.struct([("p", pa.int32()), ("q", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])))])
    from pyspark import TaskContext

    number = TaskContext.get().partitionId()
    piece, parse = None, Parse()

    def closed() -> dict:
        return piece | {"symbols": [dict(p=p, q=q, cost=cost, audit=audit)
                                    for (p, q), (cost, audit) in parse.whole().items()]}

    for batch in batches:
        done = []
        for conv_id, turn, initial, fault in zip(*(batch.column(c).to_pylist() for c in (
                "conv_id", "turn", "initial", "fault")), strict=True):
            if piece is None or piece["conv_id"] != conv_id:
                if piece:
                    done.append(closed())
                piece, parse = dict(conv_id=conv_id, piece=number, n_rows=0, first_initial=initial, last_initial=None,
                                    first_turn=None, last_turn=None, n_turns=0, illegal=0, blank=0, duplicate=0,
                                    truncated=0), Parse()
            if piece["n_rows"]:
                piece["illegal"] += piece["last_initial"] + initial not in ALLOWED
            if turn is not None and turn != piece["last_turn"]:
                piece["n_turns"] += 1
                piece["first_turn"] = turn if piece["first_turn"] is None else piece["first_turn"]
                piece["last_turn"] = turn
            piece["n_rows"] += 1
            piece["last_initial"] = initial
            if fault:
                piece[fault] += 1
            parse.add(1, row_cell(initial, fault in ("blank", "duplicate"), fault == "truncated"))
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=schema)
    if piece:
        yield pa.RecordBatch.from_pylist([closed()], schema=schema)


RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


class _Conversation:
    """Joins a conversation's pieces, then applies the edits to its rows as they pass by."""

    def __init__(self, conv_id: int):
        self.row = dict(conv_id=conv_id, gaps=0, blank=0, duplicate=0, truncated=0, illegal=0, cost=0, audit="")
        self.parse, self.last, self.first_turn, self.last_turn, self.turns = Parse(), None, None, None, 0
        self.at, self.state, self.digest, self.lines = None, 0, hashlib.sha256(), 0

    def add_piece(self, piece: dict) -> None:
        for name in ("blank", "duplicate", "truncated", "illegal"):
            self.row[name] += piece[name]
        if self.last is not None:
            self.row["illegal"] += self.last + piece["first_initial"] not in ALLOWED
        self.last = piece["last_initial"]
        if piece["n_turns"]:
            self.turns += piece["n_turns"] - (piece["first_turn"] == self.last_turn)
            self.first_turn = piece["first_turn"] if self.first_turn is None else self.first_turn
            self.last_turn = piece["last_turn"]
        self.parse.add(piece["n_rows"], {(s["p"], s["q"]): (s["cost"], s["audit"]) for s in piece["symbols"]})

    def _decide(self) -> None:
        cell = self.parse.whole()
        self.row["cost"], self.row["audit"] = min(cell[0, end] for end in ENDS if (0, end) in cell)
        if self.turns:
            self.row["gaps"] = self.last_turn - self.first_turn + 1 - self.turns
        self.at = 0

    def _write(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
        self.lines += 1

    def _insert(self) -> None:
        """Write the inserted turns that stand here."""
        while self.row["audit"][self.at:self.at + 1] == "I":
            self._write(self._next_role(), "")
            self.at += 1

    def _next_role(self) -> str:
        """The role that has to follow, for a turn that is inserted or given another role."""
        initial = "a" if self.state == 2 else "u"
        self.state = STEPS[self.state, initial]
        return ROLES[initial]

    def add_row(self, role: str, text: str) -> None:
        if self.at is None:
            self._decide()
        self._insert()
        edit = self.row["audit"][self.at]
        self.at += 1
        if edit == "K":
            self.state = STEPS[self.state, role[:1]]
            self._write(role, text)
        elif edit == "R":
            self._write(self._next_role(), text)

    def result(self) -> dict:
        if self.at is None:
            self._decide()
        self._insert()
        return self.row | {"repaired_sha256": self.digest.hexdigest()}


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in (
        "gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()), ("repaired_sha256", pa.string())])
    current = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if current is None or current.row["conv_id"] != row["conv_id"]:
                if current:
                    done.append(current.result())
                current = _Conversation(row["conv_id"])
            if row["parsed"]:
                current.add_piece(row["parsed"])
            elif row["role"] is not None:
                current.add_row(row["role"], row["text"])
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=schema)
    if current:
        yield pa.RecordBatch.from_pylist([current.result()], schema=schema)


def with_faults(rows: DataFrame) -> DataFrame:
    """Rows with their first ``fault``: blank, duplicate (of an earlier row), truncated, or null.

    Only a digest of the text goes on, so that long texts are not shuffled here.
    """
    last = F.substring(F.rtrim("text", F.lit(" \t\n\v\f\r")), -1, 1)
    narrow = rows.select("conv_id", "turn", "role", F.substring("role", 1, 1).alias("initial"), F.md5("text").alias("digest"),
                         F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").alias("fault"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    return narrow.withColumn("fault", F.when(seen & ~F.col("fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("fault")))


def repair_conversations(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Each conversation's faults, its cheapest repair and a digest of the repaired turns.

    Reads conv_id, turn, role and text.  Rows go by turn, null turns first, rows of equal
    turn by role and text.  A null role or text is one space.  Returns, per conversation:

    - gaps: missing turn numbers between the first and the last, 0 if all are null;
    - blank, duplicate, truncated: rows by their first fault;
    - illegal: neighbouring rows whose roles may not follow each other;
    - cost and audit: the cheapest edits, K (keep), R (another role), D (delete) and I
      (insert an empty turn), in order; of equally cheap ones the first in ASCII order;
    - repaired_sha256: digest of the repaired ``role:text`` lines.

    ``conv_ids`` adds conversations that have no rows: zeros, an empty audit and the
    digest of an empty text.  One task writes a conversation's digest, in the order of
    its rows, holding its audit but not its texts.
    """
    rows = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "digest"]
    pieces = (with_faults(rows).repartitionByRange(*order).sortWithinPartitions(*order)
              .select("conv_id", "turn", "initial", "fault").mapInArrow(_parse_pieces, PIECE))
    nothing = F.lit(None)
    parsed = F.struct(*[c.split()[0] for c in PIECE.split(", ")[:12]], "symbols")
    steps = pieces.select("conv_id", F.lit(0).alias("step"), F.col("piece").cast("long").alias("turn"),
                          nothing.cast("string").alias("role"), nothing.cast("string").alias("text"), parsed.alias("parsed"))
    kind = steps.schema["parsed"].dataType
    steps = steps.union(rows.select("conv_id", F.lit(1), "turn", "role", "text", nothing.cast(kind)))
    if conv_ids is not None:
        steps = steps.union(conv_ids.select(F.col("conv_id").cast("long"), F.lit(2), nothing.cast("long"),
                                            nothing.cast("string"), nothing.cast("string"), nothing.cast(kind)).distinct())
    return (steps.withColumn("digest", F.md5("text")).repartition("conv_id")
            .sortWithinPartitions("conv_id", "step", F.asc_nulls_first("turn"), "role", "digest")
            .select("conv_id", "role", "text", "parsed").mapInArrow(_apply, RESULT))
