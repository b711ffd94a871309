"""Conversation repair against a search over all edits, on chat rows made up for the test."""

import hashlib
import random
import re
from itertools import groupby

import pytest

from chronoseq.llm.conversations import MUST_GO, conversation_summaries, least_audits, repair_conversations, vectors_before

ROLE = {0: "user", 1: "user", 3: "user", 2: "assistant"}
AFTER = {"user": 2, "assistant": 3}


def cheapest(rows: list[tuple[str, str, bool, bool]]) -> tuple[int, str, list[str]]:
    """(cost, letters, repaired lines) of the best edits; rows are (role, text, must go, truncated)."""
    best = {0: (0, "", []), 3: (0, "", []), 2: (5, "I", ["assistant:"]), 1: (10, "II", ["user:", "assistant:"])}
    for role, text, gone, cut in reversed(rows):
        new = {}
        for q in range(4):
            ways = [(best[q][0] + 2, "D" + best[q][1], best[q][2])]
            if not gone:
                legal = {0: "su", 1: "u", 2: "a", 3: "u"}[q]
                if role[:1] and role[:1] in legal:
                    b = best[{"s": 1, "u": 2, "a": 3}[role[0]]]
                    ways.append((b[0] + 5 * cut, "K" + b[1], [f"{role}:{text}", *b[2]]))
                b = best[AFTER[ROLE[q]]]
                ways.append((b[0] + 5 * cut + 1, "R" + b[1], [f"{ROLE[q]}:{text}", *b[2]]))
            new[q] = min(ways)
        for _ in range(4):
            for q in range(4):
                b = new[AFTER[ROLE[q]]]
                new[q] = min(new[q], (b[0] + 5, "I" + b[1], [f"{ROLE[q]}:", *b[2]]))
        best = new
    return best[0]


def expected(rows: list[tuple]) -> dict:
    out = {}
    key = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    for conv, part in groupby(sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, *key(r))), lambda r: r[0]):
        seen, judged, count = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
        part = [(r[1], r[2] or "", r[3] or "") for r in part]
        for _, role, text in part:
            shown = text.strip(" \t\n\v\f\r")
            fault = ("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None)
            seen.add((role, text))
            if fault:
                count[fault] += 1
            judged.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
        turns = [t for t, _, _ in part if t is not None]
        cost, audit, lines = cheapest(judged)
        illegal = sum((a[1][:1] or "?") + (b[1][:1] or "?") not in ("su", "ua", "au") for a, b in zip(part, part[1:]))
        out[conv] = {"conv_id": conv, "gaps": max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, **count, "illegal": illegal,
                     "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}
    return out


@pytest.fixture(scope="module")
def chats():
    rng, rows = random.Random(4), []
    for conv in range(60):
        for turn in range(rng.choice([1, 3, 8, 20])):
            role = rng.choice(["user", "assistant", "system", "tool", None, ""]) if rng.random() < 0.4 else ("user", "assistant")[turn % 2]
            text = rng.choice(["Yes.", "No", "", " \n", None, f"Say {rng.randrange(9)}!", f"cut {turn}", "Ende。", "Why?  "])
            rows.append((conv if conv else None, turn + rng.choice([0, 0, 0, 3]) if rng.random() < 0.9 else None, role, text))
    return rows + rows[::9]


@pytest.mark.parametrize("piece", [128, 3, 1])
def test_repairs_equal_brute_force(spark, chats, piece):
    rows = spark.createDataFrame([(*r, 1) for r in chats], "conv_id long, turn long, role string, text string, kind int").repartition(5)
    got = {r.conv_id: r.asDict() for r in conversation_summaries(repair_conversations(rows, piece_rows=piece)).collect()}
    assert got == expected(chats)


def test_repaired_roles_alternate_and_empty_tables(spark, chats):
    rows = spark.createDataFrame(chats, "conv_id long, turn long, role string, text string")
    for r in repair_conversations(rows).where("whole").collect():
        assert re.fullmatch("(s?(ua)+)?", "".join(m.role[0] for m in r.messages))
    assert conversation_summaries(repair_conversations(rows.where("false"))).count() == 0


def test_pieces_agree_with_the_whole():
    rng = random.Random(1)
    kinds = bytes(rng.choice([0, 1, 2, 3, 4, 5, 6, MUST_GO, 3, 3]) for _ in range(400)) + bytes([3] * 300)
    whole = least_audits(kinds, 0, True)[0][0]
    cuts = [0, 1, 50, 51, 300, 600, 700]
    parts, after, starts = [kinds[a:b] for a, b in zip(cuts, cuts[1:])], 0, []
    for part in reversed(parts):
        starts.append(after)
        after = vectors_before(part)[after]
    state, audit = 0, ""
    for k, (part, start) in enumerate(zip(parts, reversed(starts))):
        audits, states = least_audits(part, start, k == len(parts) - 1)
        audit, state = audit + audits[state], states[state]
    assert audit == whole
