"""Repair the turn structure of conversations with the fewest, cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn.  Each turn is one symbol: its role and its
fault.  Re-Pair compresses the symbol sequences of many conversations with
one shared grammar; every rule gets a matrix with the cheapest edits that
lead from one state of the pattern to another, put together from the
matrices of its two parts.  A conversation then costs a few matrix steps.

Texts are never gathered by conversation: a conversation is collected as one
byte per turn, and its edits go back to the stored turns by their place.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.llm.arrays import prepare
from squall.llm.components import stored

KEEP, REROLE, DELETE, INSERT, MEND = 0, 3, 4, 3, 3

# A turn's symbol is 4 * role + fault, written as a letter from A on.
ROLES = "sua "
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)

# States of the pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}

# Rules that a task keeps for later conversations, and turns of one conversation that are collected together first.
MAX_RULES = 2000
BLOCK = 4096

WHITE = " \t\n\x0b\f\r"

SOLVED = pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")],
                    ("audit", pa.string()), ("first", pa.int64()), ("edits", pa.list_(pa.string()))])

# A piece of an audit: letters, or two pieces in a row.  Rules share the pieces of their parts.
Rope = str | tuple["Rope", "Rope"]
Steps = dict[tuple[int, int], tuple[int, Rope]]


def letters(rope: Rope) -> Iterator[str]:
    """The letters of a rope in order."""
    waiting = [rope]
    while waiting:
        piece = waiting.pop()
        if isinstance(piece, str):
            yield from piece
        else:
            waiting += [piece[1], piece[0]]


def _first(a: Rope, b: Rope) -> bool:
    """Whether a comes before b.  Equal costs over the same turns rule out that one begins with the other."""
    if a is b:
        return False
    for x, y in zip(letters(a), letters(b)):
        if x != y:
            return x < y
    return False


def _offer(steps: Steps, way: tuple[int, int], cost: int, audit: Rope) -> None:
    known = steps.get(way)
    if known is None or cost < known[0] or cost == known[0] and _first(audit, known[1]):
        steps[way] = cost, audit


def then(left: Steps, right: Steps) -> Steps:
    """The cheapest edits over two stretches in a row, by the states before and after."""
    found: Steps = {}
    for (a, b), (cost, audit) in left.items():
        for c in range(4):
            more = right.get((b, c))
            if more is not None:
                _offer(found, (a, c), cost + more[0], (audit, more[1]) if audit and more[1] else audit or more[1])
    return found


def _inserts() -> Steps:
    """Any number of inserted turns; three are the most that can pay."""
    none: Steps = {(s, s): (0, "") for s in range(4)}
    one = none | {(a, b): (INSERT, "I") for (a, role), b in FOLLOWS.items() if role != "s"}
    return then(then(one, one), one)


INSERTS = _inserts()


def turn_steps(symbol: int) -> Steps:
    """Edits of one turn, inserted turns before it included."""
    role, fault = ROLES[symbol // 4], symbol % 4
    edits: Steps = {(s, s): (DELETE, "D") for s in range(4)}
    if fault in (SOUND, TRUNCATED):
        extra = MEND if fault == TRUNCATED else 0
        for (a, to), b in FOLLOWS.items():
            if to == role:
                _offer(edits, (a, b), KEEP + extra, "K")
            if to != "s":
                _offer(edits, (a, b), REROLE + extra, "R")
    return then(INSERTS, edits)


class Grammar:
    """Re-Pair rules with their matrices, shared by all sequences given to `audits`."""

    def __init__(self) -> None:
        self.steps = [turn_steps(s) for s in range(16)]
        self.rules: dict[tuple[int, int], int] = {}

    def _replace(self, line: np.ndarray, pair: tuple[int, int], rule: int) -> np.ndarray:
        at = np.flatnonzero((line[:-1] == pair[0]) & (line[1:] == pair[1]))
        if pair[0] == pair[1] and len(at):
            # In a run of equal symbols every other pair is taken.
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
        line[at] = rule
        return np.delete(line, at + 1)

    def compress(self, line: np.ndarray) -> np.ndarray:
        """Apply the rules known so far, then add rules for the pairs that are still frequent.

        Negative symbols separate sequences.  A pair needs two places, and one in 1,000 of a long line's.
        """
        for pair, rule in self.rules.items():
            line = self._replace(line, pair, rule)
        least = max(2, len(line) // 1000)
        while len(self.rules) < MAX_RULES:
            inside = (line[:-1] >= 0) & (line[1:] >= 0)
            pairs, counts = np.unique((line[:-1] * (1 << 32) + line[1:])[inside], return_counts=True)
            if not len(pairs) or counts.max() < least:
                break
            pair = divmod(int(pairs[counts.argmax()]), 1 << 32)
            rule = len(self.steps)
            self.steps.append(then(self.steps[pair[0]], self.steps[pair[1]]))
            self.rules[pair] = rule
            line = self._replace(line, pair, rule)
        return line

    def audits(self, sequences: list[bytes]) -> dict[bytes, tuple[int, str]]:
        """Cost and audit of every distinct sequence of turn letters."""
        distinct = list(dict.fromkeys(sequences))
        if not distinct:
            return {}
        line = self.compress(np.frombuffer(b"@".join(distinct), dtype=np.uint8).astype(np.int64) - ord("A"))
        parts = np.split(line, np.flatnonzero(line < 0))
        found = {}
        for sequence, part in zip(distinct, parts):
            steps: Steps = {(START, START): (0, "")}
            for symbol in part[part >= 0].tolist():
                steps = then(steps, self.steps[symbol])
            ends: Steps = {}
            for (_, state), (cost, audit) in then(steps, INSERTS).items():
                if state in (START, ASSISTANT):
                    _offer(ends, (START, START), cost, audit)
            cost, audit = ends[START, START]
            found[sequence] = cost, "".join(letters(audit))
        return found


def kept_turns(sequence: bytes, audit: str) -> list[str]:
    """What each turn becomes: nothing, or K (as it is), U or A (with that role); inserted turns, u or a, stand beside a turn.

    Turns inserted after the last one stand behind it.
    """
    found, row, here, state = [], 0, "", START
    for edit in audit:
        if edit == "K":
            state = FOLLOWS[state, ROLES[(sequence[row] - ord("A")) // 4]]
            here += "K"
        elif edit in "IR":
            state = ASSISTANT if state == USER else USER
            here += ("a" if state == ASSISTANT else "u") if edit == "I" else ("A" if state == ASSISTANT else "U")
        if edit != "I":
            found.append(here)
            row, here = row + 1, ""
    if found:
        found[-1] += here
    return found


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns, stored in order with their `place`; ranges of a long conversation go to different tasks."""
    role, text = (F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text)
    rows = rows.repartitionByRange("conv_id", "turn", "role").sortWithinPartitions("conv_id", "turn", "role", "text")
    initial = F.when(F.startswith("role", F.lit("s")), 0).when(F.startswith("role", F.lit("u")), 1).when(F.startswith("role", F.lit("a")), 2).otherwise(3)
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = F.when(last == "", BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    digest = F.unhex(F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256))
    return stored(rows.select("*", initial.alias("initial"), fault.alias("fault"), digest.alias("digest"), F.monotonically_increasing_id().alias("place")), "turns")


def _sequences(ordered: DataFrame) -> DataFrame:
    """Per conversation its blocks of turn letters in order: conv_id, blocks (array of first place and letters)."""
    first = ordered.groupBy("conv_id", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    fault = F.when((F.col("fault") != BLANK) & F.col("is_first").isNull(), DUPLICATE).otherwise(F.col("fault"))
    marked = ordered.select("conv_id", "place", "initial", "fault").join(first, "place", "left")
    marked = marked.select("conv_id", "place", F.char(F.lit(ord("A")) + 4 * F.col("initial") + fault).alias("letter"))
    turns = F.array_sort(F.collect_list(F.struct("place", "letter")))
    blocks = marked.groupBy("conv_id", F.expr(f"place div {BLOCK}")).agg(turns.alias("turns")).select(
        "conv_id", F.struct(F.col("turns")[0]["place"].alias("first"), F.array_join(F.col("turns.letter"), "").alias("letters")).alias("block"))
    return blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list("block")).alias("blocks"))


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the findings of each conversation, and one with the edits of each of its blocks."""
    grammar = Grammar()
    for batch in batches:
        lists = batch.column("blocks").to_pylist()
        sequences = ["".join(b["letters"] for b in blocks).encode() for blocks in lists]
        found = grammar.audits(sequences)
        rows = []
        for conv_id, blocks, sequence in zip(batch.column("conv_id").to_pylist(), lists, sequences):
            symbols = np.frombuffer(sequence, dtype=np.uint8) - ord("A")
            roles, faults = symbols // 4, Counter((symbols % 4).tolist())
            # Roles that may follow each other: system and user, user and assistant, assistant and user.
            legal = np.isin(roles[:-1] * 4 + roles[1:], [1, 6, 9])
            cost, audit = found[sequence]
            rows.append({"conv_id": conv_id, "blank": faults[BLANK], "duplicate": faults[DUPLICATE], "truncated": faults[TRUNCATED],
                         "illegal": int((~legal).sum()), "cost": cost, "audit": audit})
            edits, at = kept_turns(sequence, audit), 0
            for block in blocks:
                rows.append({"conv_id": conv_id, "first": block["first"], "edits": edits[at:at + len(block["letters"])]})
                at += len(block["letters"])
        yield pa.RecordBatch.from_pylist(rows, SOLVED.set(0, batch.schema.field("conv_id")))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest repair of every conversation: (findings, repaired turns).

    `turns` has conv_id, turn, role and text; other columns are ignored.  A
    conversation's turns are taken by turn (nulls first), then role and text;
    a null role or text counts as one space.  Each turn's first fault counts:
    blank, duplicate (role and text seen before in the conversation), or
    truncated (the last character that is not white space is none of .!?).

    Findings, one row per conversation: conv_id, gaps (turn numbers missing
    between the least and the greatest), blank, duplicate, truncated, illegal
    (neighbours whose roles may not follow each other), cost and audit, one
    letter per edit: K keep, R change the role, D delete, I insert.  Of equally
    cheap repairs the one with the least audit is taken.

    Repaired turns: conv_id, place, part, role, text; (place, part) orders a
    conversation.  An empty table gives two empty tables.
    """
    prepare(turns.sparkSession)
    ordered = _ordered(turns)
    conv_type = ordered.schema["conv_id"].dataType.simpleString()
    solved = stored(_sequences(ordered).mapInArrow(
        _solve, f"conv_id {conv_type}, blank long, duplicate long, truncated long, illegal long, cost long, audit string, first long, edits array<string>"), "repairs")
    gaps = ordered.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"))
    findings = solved.where("first IS NULL").drop("first", "edits").withColumnRenamed("conv_id", "_conv")
    findings = gaps.join(findings, gaps["conv_id"].eqNullSafe(findings["_conv"])).drop("_conv")

    edits = solved.where("first IS NOT NULL").select("first", F.posexplode("edits").alias("at", "edit")).where("edit <> ''")
    edits = edits.select((F.col("first") + F.col("at")).alias("place"), F.posexplode(F.split("edit", "")).alias("part", "edit"))
    new_role = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").otherwise(F.col("role"))
    repaired = ordered.join(edits, "place").select(
        "conv_id", "place", "part", new_role.alias("role"), F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text")).alias("text"))
    return findings, repaired


def joined_digests(rows: DataFrame, key: str, order: list[str], line: Column) -> DataFrame:
    """SHA-256 of each key's lines in order, joined by line feeds: (key, sha256 as lowercase hex).

    Lines stream through the hash, so a key of any size needs no memory; its lines do pass one task, as SHA-256 demands.
    """
    rows = rows.select(key, *order, line.alias("line")).repartition(key).sortWithinPartitions(key, *order).select(key, "line")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done, kind = [], batch.schema.field(0).type
            for value, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is not None and value == current:
                    digest.update(b"\n")
                else:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = value, hashlib.sha256()
                digest.update(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], kind), pa.array([d for _, d in done], pa.string())], [key, "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], [key, "sha256"])

    return rows.mapInArrow(run, f"{key} {rows.schema[key].dataType.simpleString()}, sha256 string")
