"""Conversation repair against a search over all edits; the chat turns are made up for these tests."""

import itertools
import random
import re

from crashlens.llm import turn_repair as T


def cheapest(letters: str) -> tuple[int, str]:
    """Try every sequence of edits up to a cost, raising the cost until one repairs the conversation."""
    found = []

    def go(rest: str, roles: str, cost: int, audit: str, most: int) -> None:
        if cost > most or not re.fullmatch("s?(ua)*u?", roles):
            return
        if not rest and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        for role in "ua":
            go(rest, roles + role, cost + 2, audit + "I", most)
        if rest:
            letter, cut = rest[0].lower(), rest[0].isupper()
            go(rest[1:], roles, cost + 3, audit + "D", most)
            if letter != "x":
                if letter != "o":
                    go(rest[1:], roles + letter, cost + cut, audit + "K", most)
                for role in "ua":
                    go(rest[1:], roles + role, cost + cut + 2, audit + "R", most)

    for most in itertools.count():
        go(letters, "", 0, "", most)
        if found:
            return min(found)


def test_automaton_equals_search():
    rng = random.Random(4)
    some = ["".join(rng.choices("xsuaoSUAO", k=rng.randint(0, 6))) for _ in range(300)]
    automaton = T.Automaton()
    for backwards in sorted(s[::-1] for s in some):
        assert automaton.plan(backwards) == cheapest(backwards[::-1])


def test_a_remainder_is_worked_out_once(monkeypatch):
    made, node_before = [], T.node_before
    monkeypatch.setattr(T, "node_before", lambda *a: made.append(1) or node_before(*a))
    automaton = T.Automaton()
    for backwards in sorted(s[::-1] for s in ["uaua", "saua", "ua", "ua", "xua"]):
        automaton.plan(backwards)
    assert len(made) == 6  # a, u, then a and u, s, x


def test_faults_and_repairs(spark):
    turns = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 4, "assistant", "Well"), (2, None, None, None),
        (3, 1, "user", " \n"),
        (4, 5, "tool", "ok."), (4, 6, "user", "ok."),
        (None, 0, "system", "Be kind."),
    ]
    schema = "conv_id long, turn int, role string, text string"
    df = spark.createDataFrame(turns, schema).selectExpr("*", "'x' as cost", "1 as remainder")
    rows = {r["conv_id"]: tuple(r)[1:] for r in T.repair_conversations(df).collect()}
    assert rows[1] == (0, 0, 0, 0, 0, 0, "KK", "user:Hi.\nassistant:Hello!")
    assert rows[2] == (3, 1, 1, 1, 2, 7, "DKDK", "user:Hi.\nassistant:Well")
    assert rows[3] == (0, 1, 0, 0, 0, 3, "D", "")
    assert rows[4] == (0, 0, 0, 0, 1, 4, "RR", "user:ok.\nassistant:ok.")
    assert rows[None] == (0, 0, 0, 0, 0, 3, "D", "")
    assert T.repair_conversations(df.where("false")).count() == 0


def test_many_equal_and_one_long_conversation(spark):
    rows = [(c, t, "ua"[t % 2] == "u" and "user" or "assistant", "Yes." * (c == 0) + f"{t}.") for c in range(60) for t in range(4)]
    rows += [(99, t, "user", f"Line {t}. " + "word " * 200 + ".") for t in range(1500)]
    found = T.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {r["audit"] for r in found if r["conv_id"] < 60} == {"KKKK"}
    assert [(r["cost"], len(r["audit"])) for r in found if r["conv_id"] == 99] == [(1500, 1500)]
