"""Repair the structure of conversations with the cheapest edits.

Exports lose, repeat and cut off turns.  A repaired conversation has an optional system
turn and then pairs of a user and an assistant turn.  Every edit has a cost, and the
edits of a conversation are a shortest path through a lattice: one column for each turn,
one node in it for each thing that may come next.

The path is found with the auction algorithm: it grows node by node, or gives up its last
node and raises that node's price.  The final prices leave no slack on any cheapest
path, so that the first of them in the order of its edits can be read off.  Long
conversations are solved in blocks of turns from the end, each with the prices of the next.

Only one letter a turn is gathered for a conversation.  Its texts stay spread over the
cluster until the edits are applied, in order and one at a time.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.quality_rules import BLANKS

ROLES = "sua"
NAMES = {"u": "user", "a": "assistant"}
DELETE, INSERT, REROLE, UNFINISHED = 4, 3, 3, 3
BLOCK_TURNS = 32
#: The role that must come next, by the last one; a system turn comes first or not at all.
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
_FAULTS = ("", "truncated", "duplicate", "blank")
_END = (-1, "")


def _arcs(node, turns, after, last):
    """Edits at a node (turn, last role): (letter, cost, next node), by letter."""
    at, role = node
    if at == len(turns):
        if role in after:
            yield "", after[role], _END
    else:
        yield "D", DELETE, (at + 1, role)
    if at < len(turns) or last:
        yield "I", INSERT, (at, _NEXT[role])
    if at < len(turns):
        own, fault = turns[at]
        if fault not in ("duplicate", "blank"):
            extra = UNFINISHED if fault else 0
            if own == _NEXT[role] or own == "s" and not role:
                yield "K", extra, (at + 1, own)
            yield "R", REROLE + extra, (at + 1, _NEXT[role])


def _auction(start, prices, arcs) -> int:
    """Cost of the cheapest path from ``start`` to the end; raises the prices until they show it."""
    path = [start]
    while path[-1] != _END:
        node = path[-1]
        cost, following = min((cost + prices[to], to) for _, cost, to in arcs(node))
        if prices[node] < cost:
            prices[node] = cost
            path = path[:-1] or path
        else:
            path.append(following)
    return prices[start]


def _first_path(start, prices, arcs) -> tuple[str, str]:
    """Letters of the first path without slack, and the role it ends with."""
    path, dead = [(start, "")], set()
    while path[-1][0] != _END:
        node = path[-1][0]
        tight = [(to, letter) for letter, cost, to in arcs(node) if prices[node] == cost + prices[to] and to not in dead]
        if tight:
            path.append(tight[0])
        else:
            dead.add(node)
            path.pop()
    return "".join(letter for _, letter in path), path[-2][0][1]


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Total cost and letters of the edits for turns (role initial, fault).

    D deletes a turn, I inserts an empty one, K keeps and R renames its role.  Blank and
    duplicate turns must go; keeping a truncated one costs extra.  Of equally cheap edits
    the first in ASCII order count.
    """
    blocks, after, total = [], {"": 0, "a": 0}, 0
    for low in range((max(len(turns), 1) - 1) // BLOCK_TURNS * BLOCK_TURNS, -1, -BLOCK_TURNS):
        part, last = turns[low:low + BLOCK_TURNS], not blocks
        arcs = lambda node, part=part, after=after, last=last: _arcs(node, part, after, last)
        prices = defaultdict(int)
        costs = {role: _auction((0, role), prices, arcs) for role in (_NEXT if low else [""])}
        blocks.append((prices, arcs))
        # Prices stay small if only differences go on.
        least = min(costs.values())
        total, after = total + least, {role: cost - least for role, cost in costs.items()}
    letters, role = [], ""
    for prices, arcs in reversed(blocks):
        found, role = _first_path((0, role), prices, arcs)
        letters.append(found)
    return total, "".join(letters)


def placed_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, place, turn, role, text) with a running place in the order of turn, role and text.

    Sorting by ranges also spreads the turns of one very long conversation.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    order = ["conv_id", "turn", "role", "text"]
    return (rows.select("conv_id", "turn", text("role"), text("text")).repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("place", F.monotonically_increasing_id()).checkpoint())


def _code(first: Column) -> Column:
    """A hexadecimal digit for a turn's role initial and its first fault."""
    text = F.rtrim(F.col("text"), F.lit(BLANKS))
    role = F.coalesce(*(F.when(F.col("role").startswith(x), k) for k, x in enumerate(ROLES)), F.lit(len(ROLES)))
    fault = F.when(text == "", 3).when(~first, 2).when(~F.right(text, F.lit(1)).isin(*".!?"), 1).otherwise(0)
    return F.lower(F.hex(4 * role + fault))


_AUDIT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def audit_conversations(placed: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and their cost of every conversation of ``placed_turns``.

    A turn counts for its first fault: ``blank``, ``duplicate`` (role and text came
    before) or ``truncated`` (no final mark).  ``illegal`` counts neighbours whose roles
    can't follow each other, ``gaps`` missing turn numbers.  ``conversations`` (conv_id)
    get a row of zeros if they have no turns.
    """
    firsts = (placed.groupBy("conv_id", F.sha2(F.concat_ws(":", F.char_length("role"), "role", "text"), 256))
              .agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first")))
    joined = lambda x: F.array_join(F.transform(F.sort_array(F.collect_list(x)), lambda y: y["codes"]), "")
    codes = (placed.join(firsts, "place", "left").withColumn("codes", _code(F.coalesce("first", F.lit(False))))
             .groupBy("conv_id", F.shiftright("place", 12).alias("at")).agg(joined(F.struct("place", "codes")).alias("codes")))
    parts = codes.unionByName(placed.select("conv_id", "turn").distinct(), allowMissingColumns=True)
    if conversations is not None:
        parts = parts.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    gaps = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    whole = parts.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).alias("gaps"), joined(F.when(F.col("codes").isNotNull(), F.struct("at", "codes"))).alias("codes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solved = {}
        for batch in batches:
            found = []
            for codes in batch.column(2).to_pylist():
                if codes not in solved:
                    turns = [((*ROLES, "-")[int(x, 16) // 4], _FAULTS[int(x, 16) % 4]) for x in codes]
                    faults = [x[1] for x in turns]
                    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
                    solved[codes] = (*(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, *cheapest_edits(turns))
                found.append(solved[codes])
                if len(solved) > 10_000:
                    solved.clear()
            columns = [pa.array(x, kind) for x, kind in zip(zip(*found), (*[pa.int64()] * 5, pa.string()))]
            if found:
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], [x.split()[0] for x in _AUDIT.split(", ")])

    return whole.select(F.col("conv_id").cast("long"), F.col("gaps").cast("long"), "codes").mapInArrow(run, _AUDIT)


def repaired_turns(placed: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, edit, role, text): every edit of every conversation, with the turn that it gives.

    A partition has a conversation's edits together and in order; deleted turns have no role and text.
    """
    rows = (placed.select("conv_id", "place", "role", "text")
            .union(audits.select("conv_id", F.lit(-1).cast("long"), F.lit(""), "audit")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, last, out = "", 0, "", []

        def add(conv, letter, own="", text=""):
            nonlocal at, last
            at += 1
            if letter == "D":
                out.append((conv, letter, None, None))
                return
            last = own[:1] if letter == "K" else _NEXT[last]
            out.append((conv, letter, own if letter == "K" else NAMES[last], text))

        for batch in batches:
            out = []
            for conv, place, role, text in zip(*(x.to_pylist() for x in batch.columns)):
                if place < 0:
                    edits, at, last = text, 0, ""
                else:
                    add(conv, edits[at], role, text)
                # Turns to insert follow the one before them.
                while edits[at:at + 1] == "I":
                    add(conv, "I")
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(list(zip(*out)) or [[]] * 4, (pa.int64(), *[pa.string()] * 3))],
                                             ["conv_id", "edit", "role", "text"])

    return (rows.select(F.col("conv_id").cast("long"), "place", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "place").mapInArrow(run, "conv_id long, edit string, role string, text string"))


def repair_conversations(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Audit of every conversation, with the SHA-256 of its repaired ``role:text`` lines.

    ``rows`` has conv_id, turn, role and text; null texts and roles are empty, null turns
    come first, and turns with equal numbers follow by role and text.  Rows without a
    conv_id are one conversation.  Other columns are ignored.
    """
    placed = placed_turns(rows)
    audits = audit_conversations(placed, conversations).checkpoint()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, empty = (), hashlib.sha256(), True
        for batch in batches:
            done = []
            for conv, role, text in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3))):
                if now != (conv,):
                    done += [(*now, digest.hexdigest())] if now else []
                    now, digest, empty = (conv,), hashlib.sha256(), True
                if role is not None:
                    digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                    empty = False
            yield pa.RecordBatch.from_pylist([{"id": a, "sha": b} for a, b in done], pa.schema([("id", pa.int64()), ("sha", pa.string())]))
        if now:
            yield pa.RecordBatch.from_pylist([{"id": now[0], "sha": digest.hexdigest()}])

    digests = repaired_turns(placed, audits).mapInArrow(run, "id long, sha string")
    return (audits.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left")
            .select(*audits.columns, F.coalesce("sha", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
