"""Repairs against a plain search over whole edit texts, on turns made up for the tests."""

import hashlib
import random

import pytest

from molsieve.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, place string, cost long"


def plain_repair(rows):
    """The cheapest edits of (role, text) rows, with the full edit text and all turns kept for every state."""
    def put(states, state, found):
        if state not in states or found[:2] < states[state][:2]:
            states[state] = found

    def with_inserts(states):
        for _ in range(3):
            for state, (cost, audit, out) in list(states.items()):
                for initial, role in repair.ROLES.items():
                    if (state, initial) in repair.NEXT:
                        put(states, repair.NEXT[state, initial], (cost + 3, audit + "I", [*out, (role, "")]))
        return states

    seen, states = set(), {repair.START: (0, "", [])}
    for role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        has_to_go = not words or (role, text) in seen
        extra = 3 if words and words[-1] not in ".!?" else 0
        seen.add((role, text))
        after = {}
        for state, (cost, audit, out) in with_inserts(states).items():
            put(after, state, (cost + 4, audit + "D", out))
            if not has_to_go:
                if (state, role[:1]) in repair.NEXT:
                    put(after, repair.NEXT[state, role[:1]], (cost + extra, audit + "K", [*out, (role, text)]))
                for initial, other in repair.ROLES.items():
                    if (state, initial) in repair.NEXT:
                        put(after, repair.NEXT[state, initial], (cost + extra + 3, audit + "R", [*out, (other, text)]))
        states = after
    states = with_inserts(states)
    return min((states[s] for s in repair.COMPLETE if s in states), key=lambda found: found[:2])


def invented_rows(rng, size):
    usual = [["user", "assistant"][i % 2] for i in range(size)]
    return [(role if rng.random() < 0.5 else rng.choice(["user", "assistant", "system", "tool", ""]),
             rng.choice(["same.", "cut off", "", " \n", f"turn {i}.", f"turn {i}?", f"turn {i}"])) for i, role in enumerate(usual)]


def test_repairs_equal_a_search_over_whole_edit_texts(spark):
    rng = random.Random(11)
    talks = {i: invented_rows(rng, rng.choice([1, 2, 3, 5, 9, 70])) for i in range(150)}
    rows = [(i, k, role or None, text or None, "x", 7) for i, turns in talks.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    reports = {r.conv_id: r for r in repair.repair_reports(table).collect()}
    turns = {}
    for r in sorted(repair.repaired_turns(table).collect(), key=lambda r: (r.conv_id, r.place)):
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    assert len(reports) == len(talks)
    for i, talk in talks.items():
        cost, audit, left = plain_repair(talk)
        assert (reports[i].cost, reports[i].audit, reports[i].turns_left) == (cost, audit, len(left))
        assert turns.get(i, []) == left
        assert reports[i].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()


def test_faults_are_counted_once_a_turn(spark):
    rows = [(1, None, "system", "Be kind."), (1, 2, "user", "Hi"), (1, 2, "user", "Hi"), (1, 5, "assistant", " "), (1, 9, "user", "Bye!"),
            (None, 1, "user", "Alone.")]
    found = {r.conv_id: r for r in repair.repair_reports(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (5, 1, 1, 1, 1)
    assert (found[None].audit, found[None].cost) == ("KI", 3)


def test_a_long_conversation_waits_for_a_few_turns_only():
    talk, most = repair.Conversation(), 0
    for i in range(5000):
        list(talk.read(i, ["user", "assistant"][i % 2], f"turn {i}"))
        most = max(most, len(talk._waiting))
    assert most <= 2 * repair.WAITING_TURNS


def test_hashes_that_meet_by_chance_change_nothing(monkeypatch):
    monkeypatch.setattr(repair, "_PRIME", 3)
    rng = random.Random(2)
    for _ in range(300):
        rows, talk, out = invented_rows(rng, rng.randint(0, 12)), repair.Conversation(), []
        for i, (role, text) in enumerate(rows):
            out += talk.read(i, role, text)
        out += talk.end()
        assert (talk.cost, "".join(turn.edit for turn in out)) == plain_repair(rows)[:2]


@pytest.mark.parametrize("job", [repair.repair_reports, repair.repaired_turns])
def test_an_empty_table_has_no_repairs(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
