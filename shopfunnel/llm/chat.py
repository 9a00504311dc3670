"""Conversations repaired into a legal turn order at least cost, then rendered for training.

A legal conversation has at most one system turn, first, and then user and assistant
in turn, beginning with the user.  Dynamic programming over that automaton chooses for
each turn whether to keep it, give it another role, merge it into the turn before or
put an empty turn in front.  Long conversations are solved in parts: a first pass finds
each part's least cost between any two states, a second joins the parts, a third repairs
each part between the states chosen for it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfunnel.sources.tables import table_path

ROLES = ("system", "user", "assistant")
#: Other names of the roles in chat data.
ALIASES = {"human": "user", "prompter": "user", "customer": "user", "bot": "assistant", "gpt": "assistant", "model": "assistant", "ai": "assistant", "developer": "system"}
#: States are what came last: nothing, or a turn of one of ROLES.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: (USER, SYSTEM), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE_SAME, NAME_UNKNOWN, RELABEL, MERGE_OTHER, INSERT = 1, 1, 3, 4, 5
#: Turn numbers a part spans.
PART = 256
CLOSE = "<|im_end|>\n"
#: What role marks begin with, and how that is written inside a turn's text.
MARK, QUOTED_MARK = "<|im_", "< |im_"
_NEVER = 1 << 40
#: What the functions of the three passes return.
PART_COSTS = "array<long>"
JOIN_PARTS = "array<struct<first: int, last: int, final: boolean, cost: long, n_parts: int>>"
WRITE_PART = "turns array<struct<role: string, text: string, continues: boolean>>, rendered string"


def state_of(role: str | None) -> int:
    """The state after a turn of this role; START for an unknown one."""
    name = (role or "").strip().lower()
    name = ALIASES.get(name, name)
    return ROLES.index(name) + 1 if name in ROLES else START


def steps(state: int, role: int):
    """Ways to take a turn of ``role`` after ``state``: cost, next state and the roles written (none: merged)."""
    if state != START:
        yield (MERGE_SAME if role == state else NAME_UNKNOWN + 1 if role == START else MERGE_OTHER), state, ()
    for target in FOLLOWS[state]:
        yield (0 if role == target else NAME_UNKNOWN if role == START else RELABEL), target, (target,)
        for after in FOLLOWS[target]:
            yield INSERT + (0 if role == after else NAME_UNKNOWN if role == START else RELABEL), after, (target, after)


def repair(roles: list[int], start: int = START) -> tuple[list[int], list[list[tuple[int, tuple[int, ...]]]]]:
    """Least cost of ending in each state, and for each turn and state the state before and the roles written."""
    costs = [_NEVER] * 4
    costs[start] = 0
    back = []
    for role in roles:
        best, came = [_NEVER] * 4, [(START, ())] * 4
        for state, cost in enumerate(costs):
            if cost < _NEVER:
                for extra, target, written in steps(state, role):
                    if cost + extra < best[target]:
                        best[target], came[target] = cost + extra, (state, written)
        costs = best
        back.append(came)
    return costs, back


def repaired_turns(roles: list[int], texts: list[str | None], start: int, end: int) -> list[tuple[str, str, bool]]:
    """``(role, text, continues)`` of the repaired turns between two states; only a first one can continue the part before."""
    state, written = end, []
    for came in reversed(repair(roles, start)[1]):
        written.append(came[state][1])
        state = came[state][0]
    turns: list[tuple[str, str, bool]] = []
    for targets, text in zip(reversed(written), texts, strict=True):
        text = text or ""
        if targets:
            turns += [(ROLES[t - 1], "", False) for t in targets[:-1]] + [(ROLES[targets[-1] - 1], text, False)]
        elif turns:
            turns[-1] = (turns[-1][0], "\n".join(x for x in (turns[-1][1], text) if x), turns[-1][2])
        else:
            turns.append((ROLES[start - 1], text, True))
    return turns


def part_costs(roles: pd.Series) -> pd.Series:
    """Least cost of each part between any two states, by the first and then the last."""
    return pd.Series([[cost for start in range(4) for cost in repair([state_of(r) for r in own], start)[0]] for own in roles])


def chosen_states(costs: list[int]) -> list[dict]:
    """For the parts of a conversation, given their costs in a row, the states between them that cost least overall."""
    so_far, back = [0, _NEVER, _NEVER, _NEVER], []
    for k in range(0, len(costs), 16):
        options = [min((so_far[s] + int(costs[k + 4 * s + t]), s) for s in range(4)) for t in range(4)]
        so_far = [cost for cost, _ in options]
        back.append([state for _, state in options])
    total, state, found = min(so_far), min(range(4), key=lambda s: (so_far[s], -s)), []
    for came in reversed(back):
        found.append({"first": came[state], "last": state, "final": not found, "cost": total, "n_parts": len(back)})
        state = came[state]
    return found[::-1]


def join_parts(costs: pd.Series) -> pd.Series:
    return pd.Series([chosen_states(own) for own in costs])


def write_part(roles: pd.Series, texts: pd.Series, first: pd.Series, last: pd.Series, final: pd.Series) -> pd.DataFrame:
    out = []
    for own, said, begin, end, ends in zip(roles, texts, first, last, final, strict=True):
        turns = repaired_turns([state_of(r) for r in own], list(said), int(begin), int(end))
        out.append(([{"role": r, "text": t, "continues": c} for r, t, c in turns], render(turns, begin == START, bool(ends))))
    return pd.DataFrame(out, columns=["turns", "rendered"])


def render(turns: list[tuple[str, str, bool]], begins: bool, ends: bool) -> str:
    """Turns between role marks; a turn is closed by the next one, so that a part can continue it.

    Role marks inside a text get a space after ``<``, so that no text can pose as a turn.
    """
    out, is_open = [], not begins
    for role, text, continues in turns:
        text = text.replace(MARK, QUOTED_MARK)
        if continues:
            out.append(f"\n{text}" if text else "")
        else:
            out.append(f"{CLOSE if is_open else ''}<|im_start|>{role}\n{text}")
            is_open = True
    return "".join(out) + (CLOSE if ends else "")


def format_chats(conversations: DataFrame) -> DataFrame:
    """``(conv_id, part, n_parts, cost, turns, rendered)`` of each conversation, repaired as a whole.

    ``cost`` is the whole conversation's.  Most have one part; longer ones have a part
    for every ``PART`` turn numbers, ``n_parts`` in all, whose ``rendered`` texts joined in
    order are the conversation's.  Turns are taken by number, then role and text; exact repeats count
    once.  Null texts are empty, null and unknown roles may take any role; turns without
    a number come first, and rows without a conversation are left out.  Other columns
    are ignored.
    """
    turns = conversations.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turns = turns.withColumn("part", F.floor(F.col("turn") / PART)).where("conv_id is not null and part is not null")
    # Both passes read the parts from this one shuffle, and the join below leaves them in place.
    sorted_turns = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    parts = turns.groupBy("conv_id", "part").agg(sorted_turns.alias("t")).select("conv_id", "part", F.col("t.role").alias("roles"), F.col("t.text").alias("texts"))
    costs = parts.select("conv_id", "part", F.pandas_udf(part_costs, PART_COSTS)("roles").alias("costs"))
    whole = costs.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("p"))
    states = whole.select("conv_id", F.col("p.part").alias("parts"), F.pandas_udf(join_parts, JOIN_PARTS)(F.flatten("p.costs")).alias("states"))
    states = states.select("conv_id", F.explode(F.arrays_zip(F.col("parts").alias("part"), F.col("states").alias("state"))).alias("s")).select("conv_id", "s.part", "s.state.*")
    written = parts.join(states, ["conv_id", "part"]).select("conv_id", "part", "n_parts", "cost", F.pandas_udf(write_part, WRITE_PART)("roles", "texts", "first", "last", "final").alias("w"))
    return written.select("conv_id", "part", "n_parts", "cost", "w.turns", "w.rendered")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation repaired and rendered."""
    return format_chats(spark.read.parquet(table_path(data_dir, "conversations")))
