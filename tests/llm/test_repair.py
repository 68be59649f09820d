"""Conversation repair; all turns are made up for these tests."""

import hashlib
import heapq
import random
import re

from pulsegrid.llm import repair


def searched_edits(turns):
    """Cheapest edits by trying all of them in the order of cost and letters."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, roles
        options = [(3, "I", 0, x) for x in "ua"]
        if at < len(turns):
            own, fault = turns[at]
            options.append((4, "D", 1, ""))
            if fault in ("", "truncated"):
                options += [(3 * bool(fault), "K", 1, own), *((3 + 3 * bool(fault), "R", 1, x) for x in "ua")]
        for price, letter, step, role in options:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(heap, (cost + price, audit + letter, at + step, roles + role))


def test_edits_are_the_cheapest_and_first(monkeypatch):
    rng = random.Random(1)
    for turn in range(1500):
        monkeypatch.setattr(repair, "BLOCK_TURNS", rng.choice([1, 2, 3, 32]))
        turns = [(rng.choice("suaua-"), rng.choice(["", "", "", "truncated", "duplicate", "blank"])) for _ in range(rng.randint(0, 6))]
        assert repair.cheapest_edits(turns) == searched_edits(turns)[:2], turns


def test_long_conversations_in_blocks():
    turns = [("u", ""), ("a", "truncated")] * 5000
    assert repair.cheapest_edits(turns + [("a", "blank")] * 100) == (15_400, "K" * 10_000 + "D" * 100)


def plain_repair(rows):
    """Audit and repaired lines of one conversation."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    numbers = [t for known, t, _, _ in rows if known]
    seen, turns = set(), []
    for _, _, role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role[:1] if role[:1] in tuple("sua") else "-", fault))
    cost, audit, roles = searched_edits(turns)
    lines, roles, left = [], iter(roles), iter(rows)
    for letter in audit:
        row = next(left) if letter != "I" else (0, 0, "", "")
        if letter != "D":
            role = next(roles)
            lines.append(f"{row[2] if letter == 'K' else {'u': 'user', 'a': 'assistant'}[role]}:{row[3]}")
    faults = [x[1] for x in turns]
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return (gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repairs_match_a_plain_version(spark):
    rng, rows = random.Random(7), []
    for conv in [*range(60), None]:
        for _ in range(rng.randint(1, 7)):
            rows.append((conv, rng.choice([None, 0, 1, 2, 3, 5, 9]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                         rng.choice(["Yes.", "No", "Why?\n", " ", "", None, "a\nb!", "Go. On"])))
    rows.append((70, 4, None, None))
    table = spark.createDataFrame([(*x, 1) for x in rows], "conv_id long, turn long, role string, text string, place int").repartition(5)
    every = spark.createDataFrame([(3,), (99,)], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in repair.repair_conversations(table, every).collect()}
    want = {conv: plain_repair([x[1:] for x in rows if x[0] == conv]) for conv in {x[0] for x in rows}}
    assert got == want | {99: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}


def test_empty_table(spark):
    assert repair.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
