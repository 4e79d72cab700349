"""Repair of conversations against a search over all edits.  All chat turns here are made up."""

from __future__ import annotations

import heapq
import random
import re

import pytest

from loanlake.llm import conversation_repair as cr

ROLES = ["system", "user", "assistant", "tool", None]


def plain_repair(turns):
    """(cost, edits, repaired) by trying edits in order of cost and then of their letters."""
    seen, faults = set(), []
    for role, text in turns:
        shown = re.sub(r"[\x20\x09-\x0D]+\Z", "", text or "")
        faults.append("gone" if not shown or (role or "", text or "") in seen else "" if shown[-1] in ".!?" else "cut off")
        seen.add((role or "", text or ""))
    ahead = [(0, "", 0, ())]
    done = set()
    while ahead:
        cost, edits, at, made = heapq.heappop(ahead)
        initials = "".join((role or " ")[:1] for role, _ in made)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, edits, "\n".join(f"{role}:{text}" for role, text in made)
        if (at, initials[-1:]) in done or not re.fullmatch("s?(ua)*u?", initials):
            continue
        done.add((at, initials[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(ahead, (cost + 3, edits + "I", at, (*made, (role, ""))))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(ahead, (cost + 4, edits + "D", at + 1, made))
            if faults[at] != "gone":
                extra = 3 * (faults[at] == "cut off")
                heapq.heappush(ahead, (cost + extra, edits + "K", at + 1, (*made, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(ahead, (cost + 3 + extra, edits + "R", at + 1, (*made, (new, text))))
    raise AssertionError("no repair")


def conversations():
    chosen, found = random.Random(4), []
    for _ in range(150):
        size = chosen.choice([1, 2, 3, 5, 8, 12])
        found.append([(chosen.choice(ROLES), chosen.choice(["Yes.", "No?", "cut", "", " ", None, "Why! \n", f"T{chosen.randrange(9)}."]))
                      for _ in range(size)])
    return found + [[(("user", "assistant")[i % 2], f"{i}.") for i in range(40)]]


@pytest.mark.parametrize("stretch", [2, cr.STRETCH])
def test_repairs_match_a_search_over_all_edits(spark, stretch):
    every = conversations()
    rows = [(i if i else None, t, role, text, "x") for i, turns in enumerate(every) for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, signature string")
    found = {row.conv_id or 0: row for row in cr.repair_conversations(turns, stretch).collect()}
    assert len(found) == len(every)
    for i, own in enumerate(every):
        assert (found[i].cost, found[i].audit, found[i].repaired) == plain_repair(own), own


def test_counts_gaps_and_order(spark):
    rows = [(1, 5, "assistant", "b."), (1, None, "system", "s."), (1, 2, "user", "a."), (1, 2, "user", "a."), (2, None, "user", "x")]
    found = {r.conv_id: r for r in cr.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert (found[1].gaps, found[1].duplicate, found[1].illegal, found[1].audit, found[1].cost) == (2, 1, 1, "KKDK", 4)
    assert (found[2].gaps, found[2].truncated, found[2].audit, found[2].cost) == (0, 1, "D", 4)


def test_equal_ends_share_nodes():
    automaton = cr.Automaton()
    for signature in ("abcbcbc", "bcbcbc", "cbcbc"):
        node = automaton.end(cr._DONE[0])
        for turn in reversed(signature):
            node = automaton.extend(turn, node)
    assert len(automaton.nodes) == 1 + len("abcbcbc")


def test_an_empty_table_gives_no_rows(spark):
    assert cr.repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
