"""Conversation repair against a search over all edits, on made-up and deliberately damaged chat turns."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from itertools import count

import numpy as np

from lakeshore.llm import conversation_repair, queries

TURNS = "conv_id long, turn long, role string, text string, audit string, best string"
SOUND = re.compile("(s?(ua)+)?")


def faults_of(rows: list[tuple[str, str]]) -> list[str]:
    seen, out = set(), []
    for role, text in rows:
        visible = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """The least (cost, audit) by trying every edit, cheapest first, and the repaired lines."""
    faults = faults_of(rows)

    def follow(limit: int):
        found = []

        def go(i: int, cost: int, audit: str, initials: str, lines: list[str]) -> None:
            if cost > limit or not re.fullmatch("s?(ua)*u?", initials):
                return
            if i == len(rows) and SOUND.fullmatch(initials):
                found.append((cost, audit, lines))
            for role in ("user", "assistant"):
                go(i, cost + 2, audit + "I", initials + role[0], [*lines, f"{role}:"])
            if i < len(rows):
                role, text = rows[i]
                go(i + 1, cost + 3, audit + "D", initials, lines)
                if faults[i] not in ("blank", "duplicate"):
                    more = faults[i] == "truncated"
                    go(i + 1, cost + more, audit + "K", initials + (role[:1] or "?"), [*lines, f"{role}:{text}"])
                    for new in ("user", "assistant"):
                        go(i + 1, cost + 2 + more, audit + "R", initials + new[0], [*lines, f"{new}:{text}"])

        go(0, 0, "", "", [])
        return found

    return next(min(found) for limit in count() if (found := follow(limit)))


def made_up(n: int = 120) -> dict[int, list[tuple]]:
    rng = np.random.default_rng(11)
    roles, texts = ["user", "assistant", "system", "tool", None], ["Yes.", "No!", "why", " \n", None, "So?  ", "é."]
    talks = {}
    for c in range(n):
        turns = [(None if rng.random() < 0.1 else t, roles[rng.choice(5, p=[0.4, 0.35, 0.1, 0.1, 0.05])], texts[rng.integers(7)]) for t in range(rng.integers(1, 6))]
        talks[c] = turns + turns[: c % 7 == 0]
    return talks


def sorted_turns(turns: list[tuple]) -> list[tuple]:
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", digest(t[2])))


def test_repairs_equal_a_search_over_all_edits(spark):
    talks = made_up()
    rows = [(c, *t, "clash", "clash") for c, turns in talks.items() for t in turns]
    asked = spark.createDataFrame([(c,) for c in [*talks, 999]], "conv_id long")
    got = {r.conv_id: r for r in queries.conversation_repairs(spark.createDataFrame(rows, TURNS), asked).collect()}
    assert set(got) == {*talks, 999}
    assert tuple(got[999])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    for c, turns in talks.items():
        said = [(role or "", text or "") for _, role, text in sorted_turns(turns)]
        cost, audit, lines = cheapest(said)
        faults = faults_of(said)
        numbers = {t for t, *_ in turns if t is not None}
        initials = [r[:1] for r, _ in said]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        want = (c, gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
        assert tuple(got[c]) == want, said


def test_any_split_gives_the_same_cell():
    rng = np.random.default_rng(3)
    marks = list(conversation_repair.TURN_CELLS)
    for _ in range(20):
        cells = [conversation_repair.TURN_CELLS[marks[i]] for i in rng.integers(0, len(marks), 9)]
        whole = conversation_repair.combine(cells)
        for at in range(1, 9):
            assert conversation_repair.join_cells(conversation_repair.combine(cells[:at]), conversation_repair.combine(cells[at:])) == whole


def test_long_conversations_are_parsed_in_pieces(spark):
    n = 9_000
    turns = [(None, t, "user" if t % 2 == 0 else "assistant", f"Made-up turn {t}.", "", "") for t in range(n) if t not in (101, 4000)]
    repair = conversation_repair.Repair(spark.createDataFrame(turns, TURNS))
    (row,) = repair.conversations.collect()
    assert (row.conv_id, row.gaps, row.illegal, row.cost) == (None, 2, 2, 4)
    assert row.audit == "K" * 101 + "I" + "K" * 3898 + "I" + "K" * 4999
    texts = defaultdict(str) | {r.position: r.text for r in repair.repaired().collect()}
    assert len(texts) == n and texts[101] == texts[4000] == "" and texts[8999] == "Made-up turn 8999."


def test_no_turns(spark):
    repair = conversation_repair.Repair(spark.createDataFrame([], TURNS))
    assert repair.conversations.count() == repair.repaired().count() == 0
