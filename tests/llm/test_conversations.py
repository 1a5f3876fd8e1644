import hashlib
import itertools
import re

import numpy as np
import pytest

from qcspark.llm import conversations

COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}


def brute_force_edits(turns, room=3):
    """Cheapest edits by trying every letter for every turn and insertions at
    every place, at most `room` in all."""
    best = None
    for letters in itertools.product("KRD", repeat=len(turns)):
        if any(t == "-" and e != "D" for t, e in zip(turns, letters)):
            continue
        for many in range(room + 1):
            for places in itertools.combinations_with_replacement(range(len(turns) + 1), many):
                audit = "".join("I" * places.count(k) + e for k, e in enumerate(letters)) + "I" * places.count(len(turns))
                cost = sum(COSTS[e] for e in audit) + sum(t.isupper() and e != "D" for t, e in zip(turns, letters))
                if best and (cost, audit) >= best:
                    continue
                rows, written = iter(turns), []
                for e in audit:
                    role = next(rows).lower() if e != "I" else ""
                    written += {"K": [role], "R": ["?"], "I": ["?"], "D": []}[e]
                if any(all(w in ("?", r) for w, r in zip(written, sound)) for sound in ["ua" * (len(written) // 2)] * (len(written) % 2 == 0)
                       + ["s" + "ua" * (len(written) // 2)] * (len(written) % 2 == 1 and written[0] == "s" and len(written) > 1)):
                    best = cost, audit
    return best


def test_edits_equal_brute_force():
    rng = np.random.default_rng(12)
    for n in range(6):
        for _ in range(40 if n else 1):
            turns = "".join(rng.choice(list("ssuuuaaaUAx-"), n))
            assert conversations.cheapest_edits(turns)[:2] == brute_force_edits(turns), turns


def test_blocks_joined_equal_one_search():
    rng = np.random.default_rng(13)
    for _ in range(60):
        turns = "".join(rng.choice(list("suuuaaaUAx-"), 24))
        blocks = []
        for at in range(0, 24, 5):
            ends = [(0, 3)] if at + 5 >= 24 else [(k,) for k in range(4)]
            found = [(f, e[0], conversations.cheapest_edits(turns[at:at + 5], f, e)) for f in range(4) for e in ends]
            blocks.append([dict(first=f, last=e, cost=w[0], edits=w[1], roles=w[2]) for f, e, w in found if w])
        assert conversations.join_ways(blocks) == conversations.cheapest_edits(turns)


def expected(rows):
    """The report of one conversation, from its turns in order."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    faults, seen, code = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), ""
    for _, role, text in rows:
        end = re.sub(r"[\x20\x09-\x0D]+$", "", text or "")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        letter = (role or "x")[0] if (role or "x")[0] in "sua" else "x"
        code += "-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    turns = [r[0] for r in rows if r[0] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum((a[1] or "")[:1] + (b[1] or "")[:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    cost, audit, roles = conversations.cheapest_edits(code)
    given, lines = iter(rows), []
    for edit, role in zip(audit, roles):
        row = next(given) if edit != "I" else (None, "", "")
        if edit != "D":
            lines.append(f"{row[1] if edit == 'K' else {'u': 'user', 'a': 'assistant'}[role]}:{row[2]}")
    return gaps, *faults.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None


@pytest.mark.parametrize("block", [512, 4])
def test_whole_conversations(spark, monkeypatch, block):
    # Turns made up for the test, one conversation much longer than the others.
    monkeypatch.setattr(conversations, "BLOCK", block)
    rng = np.random.default_rng(14)
    rows = []
    for conv in range(30):
        for turn in range(150 if conv == 7 else int(rng.integers(1, 9))):
            role = str(rng.choice(["user", "assistant", "system", "tool"], p=[0.45, 0.45, 0.05, 0.05]))
            text = str(rng.choice([f"Text {turn}.", f"Cut {turn}", " \n", "Same!", f"Ça va {turn}? "]))
            rows.append((conv, None if turn == 5 else turn + turn // 4, role, text))
    rows += [(40, 1, "user", ""), (41, None, "user", "Hi."), (41, None, "assistant", "Hello!")]
    turns = spark.createDataFrame([(*r, "x", "x") for r in rows], "conv_id long, turn long, role string, text string, place string, cost string")
    summary, repaired = conversations.repair_conversations(turns)
    digests = {r.conv_id: r.sha256 for r in conversations.conversation_digests(repaired).collect()}
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    got = {r.conv_id: (*(r[n] for n in names), digests.get(r.conv_id)) for r in summary.collect()}
    assert got == {c: expected([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}


def test_odd_and_no_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    odd = [(1, None, None, None), (1, None, None, None), (2, 3, None, "Text."), (2, 3, "user", None), (None, 1, "user", "Hi."), (3, 1, "", "Hm.")]
    summary, repaired = conversations.repair_conversations(spark.createDataFrame(odd, schema))
    assert {r.conv_id: (r.blank, r.audit) for r in summary.collect()} == {1: (2, "DD"), 2: (1, "DD"), 3: (0, "D")}
    assert repaired.count() == 0
    summary, repaired = conversations.repair_conversations(spark.createDataFrame([], schema))
    assert summary.count() == repaired.count() == conversations.conversation_digests(repaired).count() == 0
