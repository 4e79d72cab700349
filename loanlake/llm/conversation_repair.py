"""Cheapest repair of conversations whose turns are missing, doubled, cut off or out of order.

A sound conversation is one system turn at most, then pairs of user and assistant.
How to repair the rest of a conversation depends only on the roles and faults still to
come and on where the grammar stands.  So conversations are reduced to signatures, and
these share their ends: an automaton read from the last turn backwards has one node for
each end, whose cost and best next edit are worked out once per grammar state for all
conversations.  Long signatures are handled in stretches that double in length, the
last turns first, each joined to the results of the stretch behind it.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.llm.words import texts_of
from loanlake.operators.joins import join_small
from loanlake.session import cut_lineage

#: Turns at the end of a conversation that are handled first.
STRETCH = 64
RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Grammar states: nothing yet, after the system turn, after a user turn, after an assistant turn.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role that may be put in at each state; there is only one.
_ROLE = ("user", "user", "assistant", "user")
_MORE = tuple(_NEXT[state][role[0]] for state, role in enumerate(_ROLE))
_TURNS = "array<struct<turn:long,role:string,text:string>>"


class Choice(NamedTuple):
    """Least cost from a node in a grammar state, and the edit to begin with: K, R, D or I."""

    cost: int
    edit: str
    node: int
    state: int


class Automaton:
    """Ends of signatures, each held once.  ``nodes[n][state]`` is the best choice there."""

    def __init__(self):
        self.nodes: list[tuple[Choice, ...]] = []
        self.before: dict[tuple[str, int], int] = {}
        self.known: dict[tuple[int, ...], int] = {}

    def end(self, costs: tuple[int, ...]) -> int:
        """Node of a stretch's end, from which the four states have these costs."""
        if costs not in self.known:
            self.known[costs] = len(self.nodes)
            self.nodes.append(tuple(Choice(cost, "", -1, state) for state, cost in enumerate(costs)))
        return self.known[costs]

    def extend(self, turn: str, rest: int) -> int:
        """Node of ``turn``, a letter of a signature, followed by the node ``rest``."""
        if (turn, rest) not in self.before:
            self.before[turn, rest] = len(self.nodes)
            self.nodes.append(self._choices(turn, rest, len(self.nodes)))
        return self.before[turn, rest]

    def _choices(self, turn: str, rest: int, node: int) -> tuple[Choice, ...]:
        role, fault = _ROLES[turn]
        after, own = [choice.cost for choice in self.nodes[rest]], []
        for state, moves in enumerate(_NEXT):
            options = [Choice(DELETE + after[state], "D", rest, state)]
            if fault != "gone":
                extra = CUT_OFF * (fault == "cut off")
                options.append(Choice(RELABEL + extra + after[_MORE[state]], "R", rest, _MORE[state]))
                if role in moves:
                    options.append(Choice(extra + after[moves[role]], "K", rest, moves[role]))
            own.append(min(options))
        return _with_inserts(own, node)

    def edits(self, node: int, state: int) -> tuple[str, int]:
        """(edits, state) from a node to its stretch's end."""
        found = []
        while (choice := self.nodes[node][state]).edit:
            found.append(choice.edit)
            node, state = choice.node, choice.state
        return "".join(found), state


def _with_inserts(own: list[Choice], node: int) -> tuple[Choice, ...]:
    """Best choices of a node when turns may be put in before going on."""
    costs = [choice.cost for choice in own]
    for _ in _ROLE:
        costs = [min(cost, INSERT + costs[more]) for cost, more in zip(costs, _MORE)]
    # Equal costs are decided by the edit's letter; it alone tells where to go on.
    return tuple(min(choice, Choice(INSERT + costs[more], "I", node, more), key=lambda c: (c.cost, c.edit))
                 for choice, more in zip(own, _MORE))


#: Letter of a turn in a signature, by the role's initial ("-" for any other) and its first fault.
_LETTERS = {(role, fault): "abcdefghijkl"[4 * i + k] for i, fault in enumerate(("", "cut off", "gone")) for k, role in enumerate("sua-")}
_ROLES = {letter: turn for turn, letter in _LETTERS.items()}
#: Costs and edits after the last turn: a started pair is completed.
_DONE = ((0, 6, 3, 0), ("", "II", "I", ""))


def read_turns(turns: list[dict]) -> dict:
    """Signature and fault counts of a conversation, whose turns are in order."""
    seen, letters, count = set(), [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for turn in turns:
        role, text, fault = turn["role"] or "", turn["text"] or "", ""
        shown = text.rstrip(" \t\n\v\f\r")
        if not shown:
            count["blank"] += 1
            fault = "gone"
        elif (role, text) in seen:
            count["duplicate"] += 1
            fault = "gone"
        elif shown[-1] not in ".!?":
            count["truncated"] += 1
            fault = "cut off"
        seen.add((role, text))
        letters.append(_LETTERS[role[:1] if role[:1] in ("s", "u", "a") else "-", fault])
    initials = [(turn["role"] or "")[:1] for turn in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return {"signature": "".join(letters), **count, "illegal": illegal}


def repaired_turns(turns: list[dict], edits: str) -> list[tuple[str, str]]:
    """(role, text) of the repaired conversation."""
    found, state, rest = [], 0, iter(turns)
    for edit in edits:
        turn = None if edit == "I" else next(rest)
        if edit == "D":
            continue
        role = turn["role"] if edit == "K" else _ROLE[state]
        found.append((role, turn["text"] or "" if turn else ""))
        state = _NEXT[state][role[0]]
    return found


def _step_back(stretches: pa.Array, costs: pa.Array, edits: pa.Array) -> pa.Array:
    """Costs and edits of each state before a stretch of turns, from those after it."""
    automaton, found = Automaton(), []
    for stretch, after, behind in zip(stretches.to_pylist(), costs.to_pylist(), edits.to_pylist()):
        node = automaton.end(tuple(after))
        for turn in reversed(stretch):
            node = automaton.extend(turn, node)
        walked = [automaton.edits(node, state) for state in range(len(_NEXT))]
        found.append({"costs": [choice.cost for choice in automaton.nodes[node]], "edits": [edit + behind[state] for edit, state in walked]})
    return pa.array(found, pa.struct([("costs", pa.list_(pa.int64())), ("edits", pa.list_(pa.string()))]))


def plan_repairs(signatures: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """(signature, cost, audit) for distinct signatures: least cost and, of equal ones, the first edits by letter."""
    longest = signatures.agg(F.max(F.char_length("signature"))).first()[0] or 0
    back = F.arrow_udf(_step_back, "struct<costs:array<long>,edits:array<string>>")
    done = F.struct(F.array(*map(F.lit, _DONE[0])).cast("array<long>").alias("costs"), F.array(*map(F.lit, _DONE[1])).alias("edits"))
    plans = signatures.where(F.col("signature") == "").select("signature", F.lit(0).cast("long").alias("cost"), F.lit("").alias("audit"))
    known, begin = None, 0
    while begin < longest:
        end = begin + stretch
        ends = signatures.where(F.char_length("signature") > begin).select(F.expr(f"right(signature, {end})").alias("signature")).distinct()
        ends = ends.withColumn("rest", F.expr(f"right(signature, {begin})"))
        ends = ends.withColumn("after", done) if known is None else ends.join(
            known.select(F.col("signature").alias("rest"), F.col("best").alias("after")), "rest")
        turns = F.expr("left(signature, char_length(signature) - char_length(rest))")
        known = cut_lineage(ends.select("signature", back(turns, "after.costs", "after.edits").alias("best")))
        plans = plans.unionByName(known.select("signature", F.get("best.costs", F.lit(0)).alias("cost"), F.get("best.edits", F.lit(0)).alias("audit")))
        begin, stretch = end, 2 * stretch
    return signatures.join(plans, "signature")


def repair_conversations(turns: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; turns are taken in order, those
    without a number first, and equal numbers by role and text.  A turn is blank, or
    repeats an earlier one's role and text, or is cut off (its last character ends no
    sentence).  Keeping a turn is free; giving it the role user or assistant, deleting it
    and inserting an empty turn cost ``RELABEL``, ``DELETE`` and ``INSERT``, and a turn
    that stays cut off ``CUT_OFF``.  Blank and repeated turns must go.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbouring roles that may not
    follow one another), ``cost``, ``audit`` (initials of the edits: Keep, Rerole, Delete,
    Insert) and ``repaired`` (``role:text`` lines).  A null role or text counts as empty,
    rows without ``conv_id`` are one conversation, and an empty table gives no rows.
    """
    number = F.transform("turns", lambda turn: turn["turn"])
    present = F.filter(number, lambda n: n.isNotNull())
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct(F.col("turn").cast("long").alias("turn"), "role", "text"))).cast(_TURNS).alias("turns"))
    facts = "struct<signature:string,blank:long,duplicate:long,truncated:long,illegal:long>"
    read = F.arrow_udf(lambda column: pa.array(map(read_turns, column.to_pylist()), pa.struct(
        [("signature", pa.string()), *((name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal"))])), facts)
    read_all = cut_lineage(texts_of(conversations, "conv_id", "turns").select(
        "conv_id", "turns", F.coalesce(F.array_max(present) - F.array_min(present) + 1 - F.size(F.array_distinct(present)), F.lit(0)).alias("gaps"),
        read("turns").alias("facts")).select("conv_id", "turns", "gaps", "facts.*"))
    plans = cut_lineage(plan_repairs(read_all.select("signature").distinct(), stretch))
    write = F.arrow_udf(lambda column, edits: pa.array(
        ["\n".join(f"{role}:{text}" for role, text in repaired_turns(*row)) for row in zip(column.to_pylist(), edits.to_pylist())], pa.string()), "string")
    return join_small(read_all, plans, "signature").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", write("turns", "audit").alias("repaired"))
