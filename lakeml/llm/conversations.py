"""Repair of conversations: the cheapest edits after which user and assistant take turns.

Rows are cut into segments of bounded size, in the order of conversation and
turn. The edits of a conversation are a path through a lattice of its rows
and the speaker heard last, searched from both ends at once. A conversation
that runs over several segments is searched part by part, once for each pair
of speakers at the ends of a part, and the parts are joined.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeml.llm.blocks import rows
from lakeml.llm.common import saved

#: Who spoke last: nobody yet, the system, the user or the assistant.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
COMPLETE = (START, ASSISTANT)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: What edits cost; keeping a row is free. A truncated row that stays adds to this.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
GAP = " \t\n\x0b\x0c\r"
SEGMENT_ROWS = 4096

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
#: One row a part of a conversation with its edits; the first part also carries the report on the whole one.
PLAN = f"conv_id bigint, segment bigint, state int, edits string, {' bigint, '.join(COUNTS)} bigint, audit string, part string"
MESSAGE = "conv_id bigint, segment bigint, place int, role string, text string"


def answer_to(state: int) -> int:
    return ASSISTANT if state == USER else USER


@lru_cache
def moves(initial: str, fault: str) -> tuple[list[list], list[list]]:
    """The edits of a row from each state, and to each state: (letter, cost, other state)."""
    ahead, back = [[] for _ in STATES], [[] for _ in STATES]
    for state in STATES:
        ways = [("D", DELETE, state)]
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED if fault == "truncated" else 0
            ways.append(("R", REROLE + extra, answer_to(state)))
            if (state, initial) in FOLLOWS:
                ways.append(("K", extra, FOLLOWS[state, initial]))
        for letter, cost, to in ways:
            ahead[state].append((letter, cost, to))
            back[to].append((letter, cost, state))
    return ahead, back


INSERTS_TO = [[s for s in STATES if answer_to(s) == to] for to in STATES]


def cheapest_edits(items: list[tuple[str, str]], start: int, ends: tuple[int, ...]) -> tuple[int, str] | None:
    """The least cost, and of its edits the first in the alphabet, that lead from ``start`` to one of ``ends``.

    ``items`` are rows as (role initial, fault). Two searches settle (rows
    done, state) in the order of cost, one from each end; rows done come
    next in that order, since keeping a row is free. Where an edit joins what
    both have settled, a whole path is known. The searches go on until no
    path of equal cost can be missing.
    """
    n = len(items)
    best = [{(0, start): (0, "")}, {(n, end): (0, "") for end in ends}]
    heaps = [[(0, 0, start)], [(0, 0, end) for end in ends]]
    settled: list[set] = [set(), set()]
    found = (0, "") if not n and start in ends else None
    while heaps[0] and heaps[1] and (found is None or heaps[0][0][0] + heaps[1][0][0] <= found[0]):
        side = 0 if heaps[0][0] <= heaps[1][0] else 1
        _, steps, state = heappop(heaps[side])
        at = n - steps if side else steps
        if (at, state) in settled[side]:
            continue
        settled[side].add((at, state))
        cost, audit = best[side][at, state]
        if side:
            ways = [(at, "I", INSERT, s) for s in INSERTS_TO[state]] + [(at - 1, *w) for w in (moves(*items[at - 1])[1][state] if at else ())]
        else:
            ways = [(at, "I", INSERT, answer_to(state))] + [(at + 1, *w) for w in (moves(*items[at])[0][state] if at < n else ())]
        for to, letter, price, other in ways:
            path = (cost + price, letter + audit if side else audit + letter)
            node = (to, other)
            if node in settled[1 - side]:
                rest = best[1 - side][node]
                whole = (path[0] + rest[0], rest[1] + path[1] if side else path[1] + rest[1])
                found = whole if found is None else min(found, whole)
            if node not in settled[side] and (node not in best[side] or path < best[side][node]):
                best[side][node] = path
                heappush(heaps[side], (path[0], n - to if side else to, other))
    return found


def summary(members: list[dict], whole: bool) -> dict:
    """What a part of a conversation adds to the report, and its cheapest edits between all states, or over all if whole."""
    turns = [m["turn"] for m in members if m["turn"] is not None]
    items = [(m["role"][:1], m["fault"]) for m in members]
    found = {k: sum(f == k for _, f in items) for k in ("blank", "duplicate", "truncated")}
    ends = [COMPLETE] if whole else [(s,) for s in STATES]
    return {**found, "rows": len(items), "turns": len(set(turns)), "low": turns[0] if turns else None, "high": turns[-1] if turns else None,
            "first": items[0][0], "last": items[-1][0], "illegal": sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(items, items[1:])),
            "edits": [[cheapest_edits(items, start, end) for end in ends] for start in (STATES[:1] if whole else STATES)]}


def joined(a: dict, b: dict) -> dict:
    """The summary of two parts in a row."""
    out = {k: a[k] + b[k] for k in ("blank", "duplicate", "truncated", "rows", "turns", "illegal")}
    out["turns"] -= a["high"] is not None and a["high"] == b["low"]
    out["illegal"] += a["last"] + b["first"] not in ("su", "ua", "au")
    out |= {"low": b["low"] if a["low"] is None else a["low"], "high": a["high"] if b["high"] is None else b["high"],
            "first": a["first"], "last": b["last"]}
    out["edits"] = [[min(((x[0] + y[0], x[1] + y[1]) for x, y in zip(row, column) if x and y), default=None)
                     for column in zip(*b["edits"])] for row in a["edits"]]
    return out


def plan_rows(conv_id: int | None, sizes: dict[int, int], s: dict, cost: int, audit: str) -> list[dict]:
    """The edits cut at the ends of segments, given with their rows, and the report in the first row."""
    out, at, said = [], 0, 0
    has_system = (len(audit) - audit.count("D")) % 2  # every other conversation is pairs of user and assistant
    for segment, left in sizes.items():
        begin = at
        while at < len(audit) and (left or segment == max(sizes)):
            left -= audit[at] != "I"
            at += 1
        state = START if not said else SYSTEM if said == has_system else USER if (said - has_system) % 2 else ASSISTANT
        out.append({"conv_id": conv_id, "segment": segment, "state": state, "edits": audit[begin:at]})
        said += at - begin - audit.count("D", begin, at)
    gaps = 0 if s["low"] is None else s["high"] - s["low"] + 1 - s["turns"]
    out[0] |= {**{k: s[k] for k in COUNTS if k in s}, "gaps": gaps, "cost": cost, "audit": audit}
    return out


def plan_segment(table: pa.Table, firsts: pa.Table) -> pa.Table:
    """Search the conversations of a segment; its first and last one may go on in the next segments."""
    first = set(firsts["id"].to_pylist())
    members = sorted(table.to_pylist(), key=lambda r: r["id"])
    for m in members:
        text = m["text"].strip(GAP)
        m["fault"] = ("blank" if not text else "duplicate" if m["id"] not in first else "truncated" if text[-1] not in ".!?" else "")
    out = []
    for conv_id, group in groupby(members, lambda r: r["conv_id"]):
        group = list(group)
        whole = group[0] is not members[0] and group[-1] is not members[-1]
        s = summary(group, whole)
        if whole:
            out += plan_rows(conv_id, {group[0]["segment"]: len(group)}, s, *s["edits"][0][0])
        else:
            out.append({"conv_id": conv_id, "segment": group[0]["segment"], "part": json.dumps(s)})
    return rows(out, PLAN)


def join_parts(table: pa.Table) -> pa.Table:
    """Join the parts of one conversation, neighbours first, so that each letter is copied a few times only."""
    found = sorted(((r["segment"], json.loads(r["part"])) for r in table.to_pylist()), key=lambda p: p[0])
    parts = [p for _, p in found]
    while len(parts) > 1:
        parts = [joined(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    cost, audit = min(tuple(parts[0]["edits"][START][end]) for end in COMPLETE if parts[0]["edits"][START][end])
    return rows(plan_rows(table["conv_id"][0].as_py(), {segment: p["rows"] for segment, p in found}, parts[0], cost, audit), PLAN)


def edit_segment(table: pa.Table, plans: pa.Table) -> pa.Table:
    """Apply the planned edits to the rows of a segment."""
    plan_of = {p["conv_id"]: p for p in plans.to_pylist()}
    out = []
    for conv_id, group in groupby(sorted(table.to_pylist(), key=lambda r: r["id"]), lambda r: r["conv_id"]):
        state, place = plan_of[conv_id]["state"], 0
        for letter in plan_of[conv_id]["edits"]:
            row = {"text": ""} if letter == "I" else next(group)
            if letter == "D":
                continue
            if letter == "K":
                role, state = row["role"], FOLLOWS[state, row["role"][0]]
            else:
                state = answer_to(state)
                role = "user" if state == USER else "assistant"
            out.append({"conv_id": conv_id, "segment": row.get("segment"), "place": place, "role": role, "text": row["text"]})
            place += 1
    segment = table["segment"][0].as_py() if len(table) else None
    return rows([{**r, "segment": segment} for r in out], MESSAGE)


def repair(conversations: DataFrame, segment_rows: int = SEGMENT_ROWS) -> tuple[DataFrame, DataFrame]:
    """Find what is wrong with each conversation and mend it with the cheapest edits.

    ``conversations`` has conv_id, turn, role and text; other columns are not
    read. Rows come in the order of turn, NULL first, then role and text. A
    NULL role or text is empty; rows without a conv_id are one conversation.

    A row is blank (white space only), else a duplicate (its role and text
    came before), else truncated (its last character is none of ``.!?``).
    Rows can be kept (K), get the role user or assistant (R, 1) or be deleted
    (D, 2), which blank and duplicate ones must; empty messages of user or
    assistant can be inserted (I, 5); truncated rows that stay add 5. What
    remains is nothing, or pairs of user and assistant, perhaps after a
    system message. Of the cheapest edits the first in the alphabet count.

    Returns the report, one row a conversation: conv_id, gaps (turns missing
    between the first and last), the numbers of blank, duplicate and
    truncated rows and of illegal neighbours, cost and audit (a letter an
    edit); and the mended rows: conv_id, segment, place, role and text, in
    the order of segment and place.
    """
    text = {c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")}
    given = conversations.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), *text.values(),
                                 F.monotonically_increasing_id().alias("copy"))  # spreads rows that repeat everything
    order = ["conv_id", "turn", "role", "text", "copy"]
    placed = given.repartitionByRange(*order).sortWithinPartitions(*order).drop("copy").withColumn("id", F.monotonically_increasing_id())
    numbered = saved(placed.withColumn("segment", F.expr(f"id div {int(segment_rows)}")), "conversations")
    firsts = numbered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("id").alias("id")).select(
        "id", F.expr(f"id div {int(segment_rows)}").alias("segment"))
    planned = saved(numbered.groupBy("segment").cogroup(firsts.groupBy("segment")).applyInArrow(plan_segment, PLAN), "plans")
    longer = planned.where("part IS NOT NULL").groupBy("conv_id").applyInArrow(join_parts, PLAN)
    plans = saved(planned.where("part IS NULL").unionAll(longer), "plans")
    messages = numbered.groupBy("segment").cogroup(plans.groupBy("segment")).applyInArrow(edit_segment, MESSAGE)
    return plans.where("cost IS NOT NULL").select("conv_id", *COUNTS, "audit"), messages


def digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, as hexadecimal text; rows are streamed in their order."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for conv_id, group in groupby(stream, lambda r: r[0]):
            digest = hashlib.sha256()
            for i, (_, role, text) in enumerate(group):
                digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    in_order = messages.repartition("conv_id").sortWithinPartitions("conv_id", "segment", "place")
    return in_order.select("conv_id", "role", "text").mapInArrow(hashed, "conv_id bigint, sha256 string")
