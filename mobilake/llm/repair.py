"""Repairing conversations at the least cost, by a dynamic program over compressed sequences.

A sound conversation has an optional system turn followed by pairs of a user and an assistant turn,
and no blank, repeated or cut-off turns. Keeping a turn is free, giving it another role costs 3,
deleting it 4, inserting an empty turn 3, and each cut-off turn that stays 3.

Only the role and fault of a turn matter for its edits, so a conversation becomes a line of letters.
Many conversations share the same stretches: Re-Pair turns the most frequent pairs of letters in
all lines into new symbols, again and again. Each symbol has one matrix, worked out once from those
of its two parts: for every state before and after it the least cost and, as a rope of shared strings,
the edits that reach it. What is left of a line is then a short product of matrices. Equal costs go
to the edits that come first in the alphabet; that is safe to decide part by part, because of two edits
strings of equal cost between the same turns neither can begin with the whole of the other.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mobilake.llm.turns import ORDER, order_keys
from mobilake.sources.scratch import Scratch

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
CUT_OFF_COST = 3
ROLES = {"u": "user", "a": "assistant"}
#: State after a turn, by its role's initial: 0 at the start, 1 after system, 2 after user, 3 after assistant.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
SOUND = (0, 3)
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Letters of a line: x for a turn that must go, else the role's initial (o: any other), in capitals if cut off.
LETTERS = "xsuaoSUAO"
#: Symbols that Re-Pair may add. More would share more work between conversations, results are the same.
MAX_RULES = 1024
PAIRS_PER_ROUND = 64
FIRST_SYMBOL = 0xE000
FLAT = 256  # letters up to which two ropes become one string

Rope = str | tuple
Matrix = list[list[tuple[int, Rope] | None]]


def spelled(rope: Rope) -> str:
    """The rope as one string."""
    parts, todo = [], [rope]
    while todo:
        top = todo.pop()
        if isinstance(top, str):
            parts.append(top)
        else:
            todo += (top[1], top[0])
    return "".join(parts)


def _tied(a: Rope, b: Rope) -> Rope:
    return a + b if isinstance(a, str) and isinstance(b, str) and len(a) + len(b) <= FLAT else (a, b)


def _better(a: tuple[int, Rope] | None, b: tuple[int, Rope] | None) -> tuple[int, Rope] | None:
    if a is None or b is None:
        return a or b
    if a[0] != b[0]:
        return min(a, b, key=lambda x: x[0])
    return a if spelled(a[1]) <= spelled(b[1]) else b


def product(left: Matrix, right: Matrix) -> Matrix:
    """Least costs, and their edits, of doing what ``left`` stands for and then what ``right`` stands for."""
    out: Matrix = []
    for row in left:
        found = [None] * 4
        for middle, a in enumerate(row):
            for end, b in enumerate(right[middle]) if a else ():
                if b and (found[end] is None or a[0] + b[0] <= found[end][0]):
                    found[end] = _better(found[end], (a[0] + b[0], _tied(a[1], b[1])))
        out.append(found)
    return out


def _insertions() -> Matrix:
    """Fewest inserted turns between any two states."""
    out: Matrix = [[None] * 4 for _ in range(4)]
    for start in range(4):
        state, n = start, 0
        while out[start][state] is None:
            out[start][state] = (n * COSTS[INSERT], INSERT * n)
            state, n = next(NEXT[state][r] for r in ROLES if r in NEXT[state]), n + 1
    return out


INSERTIONS = _insertions()


def letter_matrix(letter: str) -> Matrix:
    """What can be done with one turn, after any insertions before it."""
    role, extra = letter.lower(), CUT_OFF_COST if letter.isupper() else 0
    out: Matrix = [[None] * 4 for _ in range(4)]
    for state, ways in enumerate(NEXT):
        edits = [(state, COSTS[DELETE], DELETE)]
        if role != "x":
            edits += [(ways[r], COSTS[REROLE] + extra, REROLE) for r in ROLES if r in ways]
            edits += [(ways[role], extra, KEEP)] if role in ways else []
        for after, cost, edit in edits:
            out[state][after] = _better(out[state][after], (cost, edit))
    return product(INSERTIONS, out)


def rewritten(lines: list[str], rules: list[tuple[str, str]]) -> list[str]:
    """The lines with every rule's pair replaced by its symbol, rule by rule."""
    text = "\n".join(lines)
    for pair, symbol in rules:
        text = text.replace(pair, symbol)
    return text.split("\n")


class Editor:
    """Finds the cheapest edits of a line, given the rules that compress it."""

    def __init__(self, rules: list[tuple[str, str]]):
        self.rules = rules
        self.matrices = {letter: letter_matrix(letter) for letter in LETTERS}
        for (left, right), symbol in rules:
            self.matrices[symbol] = product(self.matrices[left], self.matrices[right])

    def edits(self, lines: list[str]) -> list[tuple[int, str]]:
        """(cost, edits) of each line."""
        out = []
        for line in rewritten(lines, self.rules) if lines else ():
            reached: Matrix = [[(0, ""), None, None, None]]
            for symbol in line:
                reached = product(reached, self.matrices[symbol])
            ends = product(reached, INSERTIONS)[0] if line else reached[0]
            cost, rope = _better(*[ends[s] for s in SOUND])
            out.append((cost, spelled(rope)))
        return out


def learn_rules(lines: DataFrame, scratch: Scratch, max_rules: int) -> list[tuple[str, str]]:
    """Re-Pair over all lines (line, n): (pair, symbol) in the order in which they apply.

    Each round counts the pairs of all lines and replaces the most frequent ones that don't overlap.
    Pairs too rare to fill a rule's share of all letters stay. Only counted pairs reach the driver.
    """
    rules: list[tuple[str, str]] = []
    fresh: list[tuple[str, str]] = []
    total = lines.agg(F.sum(F.length("line") * F.col("n"))).first()[0] or 0

    def replace(batches: Iterator[pa.RecordBatch], rules: list[tuple[str, str]]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(rewritten(batch.column(0).to_pylist(), rules)), batch.column(1)], ["line", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for line, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for a, b in pairwise(line):
                    found[a + b] += n
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["pair", "n"])

    while len(rules) < max_rules:
        if fresh:
            lines = scratch.keep(lines.mapInArrow(lambda b, r=tuple(fresh): replace(b, r), "line string, n bigint"), f"lines{len(rules)}")
        pairs = lines.mapInArrow(count, "pair string, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
        frequent = pairs.where((F.col("n") > 1) & (F.col("n") * max_rules >= total)).orderBy(F.desc("n"), "pair").limit(PAIRS_PER_ROUND)
        fresh, firsts, seconds = [], set(), set()
        for pair, _ in frequent.collect():
            if pair[0] not in seconds and pair[1] not in firsts and len(rules) + len(fresh) < max_rules:
                firsts.add(pair[0])
                seconds.add(pair[1])
                fresh.append((pair, chr(FIRST_SYMBOL + len(rules) + len(fresh))))
        if not fresh:
            break
        rules += fresh
    return rules


def _faults(turns: DataFrame) -> DataFrame:
    """One row per conversation with turns: its counts of faults and its line of letters."""
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    rows = turns.select("conv_id", *order_keys(), F.left("role", F.lit(1)).alias("initial"), last.alias("end"))
    rows = rows.repartition("conv_id")  # one shuffle for both windows and the grouping
    order = Window.partitionBy("conv_id").orderBy(*ORDER)
    again = F.row_number().over(Window.partitionBy("conv_id", "_digest").orderBy(*ORDER)) > 1
    fault = F.when(F.col("end") == "", "blank").when(F.col("again"), "duplicate").when(~F.col("end").isin(*".!?"), "truncated")
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    rows = rows.withColumn("again", again).withColumn("fault", fault).select(
        "conv_id", "_turn", "fault", F.row_number().over(order).alias("place"),
        F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter).alias("letter"),
        F.coalesce(F.lag("_turn").over(order) != F.col("_turn"), F.col("_turn").isNotNull()).alias("new_turn"),
        (~F.concat(F.lag("initial").over(order), "initial").isin("su", "ua", "au")).alias("illegal"))
    count = lambda condition, name: F.count_if(condition).alias(name)
    return rows.groupBy("conv_id").agg(
        F.coalesce(F.max("_turn") - F.min("_turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        *[count(F.col("fault") == f, f) for f in ("blank", "duplicate", "truncated")], count(F.col("illegal"), "illegal"),
        F.concat_ws("", F.transform(F.sort_array(F.collect_list(F.struct("place", "letter"))), lambda s: s["letter"])).alias("line"))


def _with_edits(found: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Adds cost and audit to the rows of :func:`_faults`."""
    shared = found.sparkSession.sparkContext.broadcast(Editor(rules))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = batch.column("line").to_pylist()
            distinct = list(dict.fromkeys(lines))
            known = dict(zip(distinct, shared.value.edits(distinct)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([known[x][0] for x in lines], pa.int64()), pa.array([known[x][1] for x in lines], pa.string())],
                [*batch.schema.names, "cost", "audit"])

    return found.mapInArrow(run, StructType([*found.schema.fields, *StructType.fromDDL("cost bigint, audit string").fields]))


def apply_edits(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The repaired (role, text) turns."""
    state = 0
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = next(ROLES[r] for r in ROLES if r in NEXT[state])
        state = NEXT[state][role[0]]
        yield role, text


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple[str, str]]]]:
    """(conv_id, repaired turns) from rows (conv_id, role, text), of which each conversation's first holds its edits."""
    rows = (tuple(v.as_py() for v in row) for batch in batches for row in zip(*batch.columns))
    for conv, told in groupby(rows, key=itemgetter(0)):
        _, _, audit = next(told)
        yield conv, apply_edits(audit, ((role, text) for _, role, text in told))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done = ((conv, _digest(told)) for conv, told in _repaired(batches))
    while part := list(islice(done, 4096)):
        yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in part], pa.int64()), pa.array([p[1] for p in part])], ["conv_id", "repaired_sha256"])


def _digest(told: Iterator[tuple[str, str]]) -> str:
    digest = hashlib.sha256()
    for n, (role, text) in enumerate(told):
        digest.update(f"{chr(10) if n else ''}{role}:{text}".encode())
    return digest.hexdigest()


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done = ((conv, n, role, text) for conv, told in _repaired(batches) for n, (role, text) in enumerate(told))
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    while part := list(islice(done, 256)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _told(turns: DataFrame) -> DataFrame:
    empty = lambda c: F.coalesce(c, F.lit("")).alias(c)
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", empty("role"), empty("text")).where("conv_id IS NOT NULL")


def _edited(turns: DataFrame, report: DataFrame) -> DataFrame:
    """Each conversation's edits, then its turns in order, whole conversations to a task, streamed and never held."""
    heads = report.select("conv_id", F.lit(0).alias("_told"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = _told(turns).select("conv_id", F.lit(1).alias("_told"), *order_keys(), "role", "text")
    return rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", "_told", *ORDER).select("conv_id", "role", "text")


def find_edits(turns: DataFrame, max_rules: int = MAX_RULES) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and cheapest edits.

    Columns: gaps (missing turn numbers), blank, duplicate and truncated (turns by their first fault), illegal
    (neighbours whose roles don't follow each other), cost and audit: an initial for each edit in order,
    Keep, Rerole, Delete or Insert. Turns are ordered by number, nulls first, then by role and text. Null
    roles and texts count as empty; turns without a conv_id belong to no conversation and are left out.
    A conversation's turns meet in one task, which holds a few bytes for each, but no text.
    """
    scratch = Scratch(turns.sparkSession, "conversation-repair")
    found = scratch.keep(_faults(_told(turns)), "faults")
    rules = learn_rules(found.groupBy("line").agg(F.count("*").alias("n")), scratch, max_rules)
    return scratch.keep(_with_edits(found, rules).drop("line"), "edits")


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, turn, role, text), turns counted from 0; ``edits`` as :func:`find_edits` gives them."""
    return _edited(turns, edits).mapInArrow(_turns, "conv_id bigint, turn bigint, role string, text string")


def repaired_digests(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): digest of each repaired conversation, written as lines of ``role:text``."""
    return _edited(turns, edits).mapInArrow(_digests, "conv_id bigint, repaired_sha256 string")
