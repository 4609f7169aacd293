import hashlib
import random
from functools import cache

import pytest

from fleetscope.llm.conversations import AUDIT, PIECE, apply_repairs, fingerprints, join_pieces, options, ordered_turns, plan_repairs

# The roles that can follow each last role of a conversation.
FOLLOWS = {"": "us", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Cost and audit by trying every edit after every turn; ``turns`` as in the module under test."""
    @cache
    def rest(i, role, inserted):
        found = [(0, "")] if i == len(turns) and role in ("", "a") else []
        steps = []
        if i < len(turns):
            late = int(turns[i].isupper())
            steps.append(("D", 3, i + 1, role, 0))
            if turns[i].lower() in FOLLOWS[role]:
                steps.append(("K", late, i + 1, turns[i].lower(), 0))
            if not turns[i].isdigit():
                steps += [("R", 2 + late, i + 1, r, 0) for r in "ua" if r in FOLLOWS[role]]
        if inserted < 3:
            steps += [("I", 2, i, r, inserted + 1) for r in "ua" if r in FOLLOWS[role]]
        for letter, cost, *after in steps:
            later = rest(*after)
            if later:
                found.append((cost + later[0], letter + later[1]))
        return min(found, default=None)

    return rest(0, "", 0)


def test_edits_are_cheapest_and_first():
    rng = random.Random(4)
    for _ in range(600):
        turns = "".join(rng.choice("uauauauasxUASX1230") for _ in range(rng.randint(0, 10)))
        cut = sorted(rng.sample(range(len(turns) + 1), min(len(turns) + 1, rng.randint(0, 2))))
        pieces = [p for p in (turns[a:b] for a, b in zip([0, *cut], [*cut, len(turns)])) if p]
        cost, edits = join_pieces([options(p) for p in pieces])
        assert (cost, "".join(edits).translate(AUDIT)) == cheapest(turns), turns


@pytest.fixture(scope="module")
def conversations():
    """Made-up chat turns with every kind of fault."""
    rng = random.Random(9)
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "system", "tool", None]), rng.choice(["Hi.", "Yes!", "so", "", " \t", None, "What? \n"]))
            for c in range(60) for t in range(rng.randint(1, 9)) if rng.random() < 0.9]
    rows += [(100, t, ["user", "assistant"][t % 2] if t % 11 else "user", f"Turn {t}." if t % 7 else "cut") for t in range(5 * PIECE)]
    return rows + [(101, None, "user", "A."), (101, None, "assistant", "B."), (102, 5, "", "x."), (103, 1, "user", "long " * 100_000 + ".")]


def test_repairs_equal_a_plain_version(spark, conversations):
    table = spark.createDataFrame([(*r, 1, 2) for r in conversations], "conv_id long, turn long, role string, text string, key int, place int")
    ordered = ordered_turns(table)
    repairs = plan_repairs(ordered)
    got = {r["key"]: r for r in repairs.collect()}
    sums = {r["key"]: r["sha256"] for r in fingerprints(apply_repairs(ordered, repairs)).collect()}
    assert set(got) == {r[0] for r in conversations}
    for key, row in got.items():
        turns = sorted(((t is not None, t, r if r is not None else " ", x if x is not None else " ") for c, t, r, x in conversations if c == key), key=lambda t: (t[0], t[1] or 0, *t[2:]))
        letters, faults, seen = "", [], set()
        for _, _, role, text in turns:
            end = text.rstrip("\t\n\x0b\x0c\r ")[-1:]
            faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
            seen.add((role, text))
            letter = role[:1] if role[:1] in ("u", "a", "s") else "x"
            letters += {None: letter, "truncated": letter.upper()}.get(faults[-1], {"u": "1", "a": "2", "s": "3", "x": "0"}[letter])
        assert (row["blank"], row["duplicate"], row["truncated"]) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        numbers = {t[1] for t in turns if t[0]}
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert row["illegal"] == sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert (row["cost"], row["audit"]) == cheapest(letters)
        lines, last, left = [], "", list(turns)
        for edit in row["audit"]:
            turn = left.pop(0) if edit != "I" else (0, 0, "", "")
            if edit != "D":
                last = turn[2] if edit == "K" else "assistant" if last[:1] == "u" else "user"
                lines.append(f"{last}:{turn[3]}")
        assert sums.get(key, hashlib.sha256(b"").hexdigest()) == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_empty_table(spark):
    ordered = ordered_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert plan_repairs(ordered).count() == 0 and fingerprints(apply_repairs(ordered, plan_repairs(ordered))).count() == 0
