"""All conversations here are made up for the tests."""

import hashlib
import random
from functools import lru_cache

import pytest

from lakeml.llm.conversations import ASSISTANT, COMPLETE, STATES, cheapest_edits, digests, repair

NAMES = {"s": "system", "u": "user", "a": "assistant"}


def plain_edits(items, start=0, ends=COMPLETE):
    """The least (cost, audit) over all edits, one row at a time, with up to three insertions in a row."""

    @lru_cache(None)
    def best(i, state, inserted):
        options = [(0, "")] if i == len(items) and state in ends else []
        answer = 3 if state == 2 else 2

        def add(letter, cost, rest):
            if rest:
                options.append((cost + rest[0], letter + rest[1]))

        if inserted < 3:
            add("I", 5, best(i, answer, inserted + 1))
        if i < len(items):
            initial, fault = items[i]
            add("D", 2, best(i + 1, state, 0))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                add("R", 1 + extra, best(i + 1, answer, 0))
                if initial == "s" and state == 0 or initial == "u" and state != 2 or initial == "a" and state == 2:
                    add("K", extra, best(i + 1, "sua".index(initial) + 1, 0))
        return min(options, default=None)

    return best(0, start, 0)


def test_search_from_both_ends_finds_the_first_of_all_cheapest_edits():
    rng = random.Random(1)
    for _ in range(3000):
        items = [(rng.choice("suuaaax"), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 8))]
        assert cheapest_edits(items, 0, COMPLETE) == plain_edits(items)
        start, end = rng.choice(STATES), rng.choice(STATES)
        assert cheapest_edits(items, start, (end,)) == plain_edits(items, start, (end,))


def expected(rows):
    """Report and mended text of each conversation, by the plain search."""
    out = {}
    for conv in {r[0] for r in rows}:
        mine = sorted(((r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv))
        items, seen = [], set()
        for _, _, role, text in mine:
            core = text.strip(" \t\n\x0b\x0c\r")
            fault = "blank" if not core else "duplicate" if (role, text) in seen else "" if core[-1] in ".!?" else "truncated"
            seen.add((role, text))
            items.append((role[:1], fault))
        cost, audit = plain_edits(items)
        lines, i = [], 0
        for letter in audit:
            _, _, role, text = (None, None, "", "") if letter == "I" else mine[i]
            i += letter != "I"
            if letter != "D":
                speaker = "assistant" if lines and lines[-1].startswith("user:") else "user"
                lines.append(f"{role if letter == 'K' else speaker}:{text}")
        turns = [t for known, t, *_ in mine if known]
        gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(items, items[1:]))
        faults = [sum(f == k for _, f in items) for k in ("blank", "duplicate", "truncated")]
        out[conv] = (gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)
    return out


@pytest.mark.parametrize("segment_rows", [4096, 5])
def test_repair_equals_the_plain_search(spark, segment_rows):
    rng = random.Random(6)
    texts = ["Hello.", "What is it?", "It is this", " ", "", None, "Wait!\n", "ends with é"]
    rows = [(rng.randrange(40), rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
             rng.choice(texts) if rng.random() < 0.4 else f"Sentence {rng.random()}.") for _ in range(260)]
    rows += [(99, t, NAMES["ua"[t % 2]], f"Turn {t}.") for t in range(60)] + [(98, 1, "user", "Same.")] * 30 + [(None, 1, "user", "x" * 200_000 + ".")]
    rng.shuffle(rows)
    df = spark.createDataFrame([(*r, 1) for r in rows], "conv_id bigint, turn bigint, role string, text string, id int").repartition(3)
    report, messages = repair(df, segment_rows)
    shas = {r["conv_id"]: r["sha256"] for r in digests(messages).collect()}
    got = {r["conv_id"]: (*r[1:], shas.get(r["conv_id"])) for r in report.collect()}
    assert got == expected(rows)
    assert ASSISTANT == STATES[-1] and got[99][5] == 0


def test_empty_table(spark):
    report, messages = repair(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string"))
    assert report.count() == messages.count() == digests(messages).count() == 0
