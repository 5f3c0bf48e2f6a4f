"""Conversation repair against a search over all edits, on short conversations made up for the tests."""

import collections
import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from squall.llm import transcripts

FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """Least (cost, audit) over all edits, with the lines that it gives."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, lines = heapq.heappop(heap)
        if at > len(rows):
            return cost, audit, lines
        if (at, state) in done:
            continue
        done.add((at, state))
        steps = [(3, "I", at, r, f"{NAMES[r]}:") for r in "ua"]
        if at < len(rows):
            role, text, fault = rows[at]
            steps.append((4, "D", at + 1, state, None))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                steps += [(extra, "K", at + 1, role[:1], f"{role}:{text}")] + [(3 + extra, "R", at + 1, r, f"{NAMES[r]}:{text}") for r in "ua"]
        elif state in ("", "a"):
            steps.append((0, "", at + 1, state, None))
        for more, letter, to, new, line in steps:
            if line is None or (state, new) in FOLLOWS:
                heapq.heappush(heap, (cost + more, audit + letter, to, new, lines + (() if line is None else (line,))))


def expected(turns):
    turns = sorted(((t is not None, t or 0), " " if r is None else r, " " if x is None else x) for t, r, x in turns)
    seen, rows = set(), []
    for _, role, text in turns:
        ink = re.findall(r"[^\x20\x09-\x0D]", text)
        rows.append((role, text, "blank" if not ink else "duplicate" if (role, text) in seen else "" if ink[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    numbers = [t for (known, t), _, _ in turns if known]
    cost, audit, lines = cheapest(rows)
    faults = collections.Counter(fault for *_, fault in rows)
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, faults["blank"], faults["duplicate"], faults["truncated"],
            sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def check(spark, conversations):
    rows = [(k, t, r, x, 7) for k, turns in conversations.items() for t, r, x in turns]
    random.Random(1).shuffle(rows)
    # `place` clashes with a name inside the operator.
    findings, repaired = transcripts.repair(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place int").repartition(3))
    digests = {r.conv_id: r.sha256 for r in transcripts.joined_digests(repaired, "conv_id", ["place", "part"], F.concat("role", F.lit(":"), "text")).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert {r.conv_id: (*r[1:], digests.get(r.conv_id, nothing)) for r in findings.collect()} == {k: expected(t) for k, t in conversations.items()}


def test_repairs_are_the_cheapest(spark):
    draw = random.Random(3)
    roles, texts = ["user", "assistant", "system", "user", "assistant", None, "", "tool"], ["Hi.", "Go on", "Why?", "", None, " \t", "Well! \n", "No", "x" * 3000]
    check(spark, {k: [(draw.choice([None, *range(6)]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 9))] for k in range(300)})


def test_long_conversation_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(transcripts, "BLOCK", 16)
    draw = random.Random(4)
    check(spark, {1: [(t, draw.choice(["user", "assistant"]), draw.choice(["Yes.", "No", f"Line {t}."])) for t in range(1500)], 2: [(0, "user", "Hi.")]})


def test_no_conversations(spark):
    findings, repaired = transcripts.repair(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert findings.count() == repaired.count() == 0


@pytest.mark.parametrize("line", [[1, 1, 1, 1, 1], [1, 2, 1, 2, -1, 1, 2], [3]])
def test_rules_stand_for_their_pairs(line):
    grammar = transcripts.Grammar()
    short = grammar.compress(transcripts.np.array(line))
    parts = {rule: pair for pair, rule in grammar.rules.items()}

    def spell(symbol):
        return [x for part in parts[symbol] for x in spell(part)] if symbol in parts else [symbol]
    assert [x for symbol in short.tolist() for x in spell(symbol)] == line and len(short) <= len(line)
