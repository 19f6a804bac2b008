"""Cheapest repair of conversations whose turns are missing, repeated, cut off or out of turn.

A repaired conversation has role initials ``(s?(ua)+)?``: perhaps a system message, then user and
assistant in turn.  What an edit costs depends only on each turn's role and fault, so a
conversation is a short signature, one letter a turn.

All signatures share one automaton, minimised from their ends: a node stands for one remainder
of a signature, wherever it occurs, and keeps the cost to go and the best audit from each
state of the grammar.  Signatures are sorted from the end backwards, so those with a common
remainder lie side by side.  A worker reads its range of them with only the path of
the current one in memory, and works out a node when it first comes to it.  Equal signatures,
however many, spread over workers and cost one lookup each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
#: Letters of a signature: a turn that has to go, or its role; capitals are cut off.
DOOMED, OTHER = "x", "o"

# States of the grammar, by what was last kept: nothing, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
WANTED = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
AFTER = {"user": USER, "assistant": ASSISTANT}
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1


class Plan(NamedTuple):
    """The best way on from one state: ``edits`` up to the next turn, then on from ``state`` there."""

    cost: int
    edits: str
    state: int
    order: int  # among the audits from this node, by ASCII


Node = tuple[Plan, Plan, Plan, Plan]


def _node(plans: list[tuple[int, str, int, int]]) -> Node:
    """Plans of the four states, given as (cost, edits, next state, order there), with their own order."""
    places = sorted({(edits, order) for _, edits, _, order in plans})
    return tuple(Plan(cost, edits, state, places.index((edits, order))) for cost, edits, state, order in plans)


#: After the last turn only insertions can complete the conversation.
END = _node([(0, "", START, 0), (2 * INSERT, "II", ASSISTANT, 0), (INSERT, "I", ASSISTANT, 0), (0, "", ASSISTANT, 0)])


def node_before(letter: str, following: Node) -> Node:
    """The node of a turn, given the node of the rest of the conversation."""

    def ways(state: int) -> Iterator[tuple[int, str, int]]:
        yield DELETE, "D", state
        if letter == DOOMED:
            return
        cut_off, role = CUT_OFF * letter.isupper(), letter.lower()
        wanted = WANTED[state]
        if role == "s" and state == START:
            yield KEEP + cut_off, "K", SYSTEM
        if role == wanted[0]:
            yield KEEP + cut_off, "K", AFTER[wanted]
        else:
            yield REROLE + cut_off, "R", AFTER[wanted]

    best = []
    for state in range(4):
        options, inserted = [], ""
        for _ in range(4):  # after three insertions states repeat
            for cost, edit, then in ways(state):
                plan = following[then]
                options.append((len(inserted) * INSERT + cost + plan.cost, inserted + edit, plan.order, then))
            inserted, state = inserted + "I", AFTER[WANTED[state]]
        cost, edits, order, then = min(options)
        best.append((cost, edits, then, order))
    return _node(best)


class Automaton:
    """Plans for signatures that come in the order of their reversed text."""

    def __init__(self) -> None:
        self.remainder, self.path = "", [END]
        self.answer = self._read()

    def plan(self, reversed_signature: str) -> tuple[int, str]:
        """Cost and audit of the cheapest repair; the ASCII-least audit among equally cheap ones."""
        if reversed_signature != self.remainder:
            shared = 0
            for a, b in zip(reversed_signature, self.remainder):
                if a != b:
                    break
                shared += 1
            del self.path[shared + 1 :]
            for letter in reversed_signature[shared:]:
                self.path.append(node_before(letter, self.path[-1]))
            self.remainder, self.answer = reversed_signature, self._read()
        return self.answer

    def _read(self) -> tuple[int, str]:
        state, audit = START, []
        for node in reversed(self.path):
            audit.append(node[state].edits)
            state = node[state].state
        return self.path[-1][START].cost, "".join(audit)


def signature(turns: list[tuple[str, str]]) -> tuple[str, dict[str, int]]:
    """One letter per (role, text), and how many turns have each fault; a turn's first fault counts."""
    letters, seen = [], set()
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in turns:
        said = text.rstrip(BLANKS)
        letter = role[:1] if role[:1] in ("s", "u", "a") else OTHER
        if not said:
            faults["blank"] += 1
            letter = DOOMED
        elif (role, text) in seen:
            faults["duplicate"] += 1
            letter = DOOMED
        elif said[-1] not in ".!?":
            faults["truncated"] += 1
            letter = letter.upper()
        seen.add((role, text))
        letters.append(letter)
    return "".join(letters), faults


def repaired(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits of an audit."""
    out, state, rest = [], START, iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit != "D":
            if edit != "K":
                role = WANTED[state]
            state = SYSTEM if role[:1] == "s" else AFTER[WANTED[state]]
            out.append((role, text))
    return out


def _described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Signature and faults of whole conversations."""
    for batch in batches:
        rows = []
        for conv_id, turns in zip(batch["conv_id"], batch["turns"]):
            said = [(t["role"], t["text"]) for t in turns]
            letters, faults = signature(said)
            numbers = {t["turn"] for t in turns if t["turn"] is not None}
            gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
            initials = [role[:1] for role, _ in said]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            rows.append((conv_id, letters[::-1], gaps, *faults.values(), illegal, turns))
        columns = ["conv_id", "remainder", "gaps", "blank", "duplicate", "truncated", "illegal", "turns"]
        yield pd.DataFrame(rows, columns=columns).astype({"conv_id": "Int64"})


def _planned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The repair of each conversation, in the order of reversed signatures."""
    automaton = Automaton()
    for batch in batches:
        plans = [automaton.plan(r) for r in batch["remainder"]]
        texts = [
            "\n".join(f"{role}:{text}" for role, text in repaired([(t["role"], t["text"]) for t in turns], audit))
            for turns, (_, audit) in zip(batch["turns"], plans)
        ]
        out = batch.drop(columns=["remainder", "turns"])
        out["cost"], out["audit"] = [p[0] for p in plans], [p[1] for p in plans]
        out["repaired"] = texts
        yield out.astype({"conv_id": "Int64"})


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The faults of each conversation and its cheapest repair.

    ``conversations`` has conv_id, turn, role and text.  Turns are taken by number, missing numbers
    first; those that share a number by role, then text.  Null roles and texts are empty, rows without
    a conv_id form one conversation, and other columns are ignored.  An empty table gives no rows.

    A turn is blank, else a duplicate of an earlier one, else truncated (it doesn't end in
    ``.``, ``!`` or ``?``), else sound.  Keeping a turn is free, giving it another role costs 2, inserting an
    empty turn 2, deleting one 3; blank and duplicate turns have to be deleted, and a
    truncated turn that stays adds 1.

    Returns conv_id, gaps (turn numbers missing in between), blank, duplicate, truncated, illegal (neighbours
    whose roles can't follow each other), cost, audit (initials of the edits in order; among equally cheap ones the
    ASCII-least) and repaired (``role:text`` lines).  A conversation's turns must fit into one row.
    """
    turns = (
        conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"),
                    )
                )
            ).alias("turns")
        )
    )
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long"
    said = "turns array<struct<turn: long, role: string, text: string>>"
    described = turns.mapInPandas(_described, f"conv_id long, remainder string, {counts}, {said}")
    ordered = described.repartitionByRange("remainder", "conv_id").sortWithinPartitions("remainder", "conv_id")
    return ordered.mapInPandas(_planned, f"conv_id long, {counts}, cost long, audit string, repaired string")
