"""Repair of conversations: the cheapest edits after which turns alternate between user and assistant.

The ways to edit a conversation form a lattice: a node is a number of messages
dealt with and the role written last, an arc one edit.  The cheapest way
through it is found by an auction: a path grows from the start as long as its
last node's price covers the next arc, and otherwise raises that price and
steps back.  In the end every cheapest way consists of arcs whose cost equals
the fall in price, and of these the first in the order of their letters is taken.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
# Messages whose part of the lattice is solved at once.
STEP = 8

# The role written last, as its initial ('' at the start), and what may follow it.
STATES = ("", "s", "u", "a")
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
GOAL = -1

Arc = tuple[str, int, int]


def lattice(messages: str, exits: tuple[int, ...] | None) -> list[list[Arc]]:
    """Arcs (letter, cost, next node) of a stretch of messages; node ``4 * i + s`` is state ``s`` before message ``i``.

    A message is the initial of its role, in upper case if it is truncated, or
    ``!`` if it has to go.  ``exits`` has the cost that remains after the stretch
    for each state; None means that the conversation ends there.  Messages are only
    inserted before another one or at the end of a conversation, so that a
    stretch never leaves open on which side of its border an insertion belongs.
    """
    arcs: list[list[Arc]] = []
    for i, message in enumerate([*messages, None]):
        for s, state in enumerate(STATES):
            turn = STATES.index("a" if state == "u" else "u")
            here = [] if message is None and exits else [(INSERT, COSTS[INSERT], 4 * i + turn)]
            if message is None:
                if exits:
                    here.append(("", exits[s], GOAL))
                elif state in COMPLETE:
                    here.append(("", 0, GOAL))
            else:
                here.append((DELETE, COSTS[DELETE], 4 * (i + 1) + s))
                if message != "!":
                    more = TRUNCATED_COST if message.isupper() else 0
                    here.append((REROLE, COSTS[REROLE] + more, 4 * (i + 1) + turn))
                    if message.lower() in FOLLOWS[state]:
                        here.append((KEEP, COSTS[KEEP] + more, 4 * (i + 1) + STATES.index(message.lower())))
            arcs.append(sorted(here))
    return arcs


def auction(arcs: list[list[Arc]], start: int, price: list[int]) -> int:
    """The cost of the cheapest way from ``start`` to the goal; ``price`` is raised until it proves that cost.

    No price ever exceeds an arc's cost plus the price behind it.  Prices may
    be used again for another start.
    """
    path = [start]
    while path[-1] != GOAL:
        at = path[-1]
        cheapest, ahead = min((cost + (price[to] if to != GOAL else 0), to) for _, cost, to in arcs[at])
        if price[at] < cheapest:
            price[at] = cheapest
            if len(path) > 1:
                path.pop()
        else:
            path.append(ahead)
    return price[start]


def first_way(arcs: list[list[Arc]], start: int, price: list[int]) -> tuple[str, int]:
    """The first of the cheapest ways in the order of its letters, and the last node before the goal."""
    path, letters, dead = [start], [], set()
    while True:
        at = path[-1]
        for letter, cost, to in arcs[at]:
            if to not in dead and price[at] == cost + (price[to] if to != GOAL else 0):
                if to == GOAL:
                    return "".join(letters), at
                path.append(to)
                letters.append(letter)
                break
        else:
            dead.add(path.pop())
            letters.pop()


@functools.lru_cache(maxsize=100_000)
def solve(messages: str, exits: tuple[int, ...] | None) -> tuple[tuple[int, str, int], ...]:
    """For each state before a stretch of messages: the remaining cost, the edits and the state after it."""
    arcs = lattice(messages, exits)
    price = [0] * len(arcs)
    found = []
    for start in range(len(STATES)):
        cost = auction(arcs, start, price)
        edits, last = first_way(arcs, start, price)
        found.append((cost, edits, last % len(STATES)))
    return tuple(found)


def cheapest_edits(messages: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a whole conversation, from its end to its start in short stretches."""
    stretches, exits, base = [], None, 0
    for start in reversed(range(0, max(len(messages), 1), STEP)):
        found = solve(messages[start:start + STEP], exits)
        stretches.append(found)
        least = min(cost for cost, _, _ in found)
        base += least
        exits = tuple(cost - least for cost, _, _ in found)
    edits, state = [], 0
    for found in reversed(stretches):
        _, letters, state = found[state]
        edits.append(letters)
    return base + exits[0], "".join(edits)


def repair(turns: list, roles: list[str], texts: list[str]) -> dict:
    """Faults, cheapest edits and repaired messages of one conversation in order."""
    seen, messages, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in zip(roles, texts):
        end = text.rstrip(WHITE_SPACE)[-1:]
        fault = ("blank" if not end else "duplicate" if (role, text) in seen else
                 "truncated" if end not in ".!?" else None)
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        messages.append("!" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
    cost, edits = cheapest_edits("".join(messages))
    repaired, k = [], 0
    for edit in edits:
        turn = "assistant" if repaired and repaired[-1]["role"][0] == "u" else "user"
        if edit == INSERT:
            repaired.append({"role": turn, "text": ""})
            continue
        if edit != DELETE:
            repaired.append({"role": roles[k] if edit == KEEP else turn, "text": texts[k]})
        k += 1
    known = {turn for turn in turns if turn is not None}
    initials = [role[:1] for role in roles]
    return {"gaps": max(known) - min(known) + 1 - len(known) if known else 0, **faults,
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": edits, "repaired": repaired}


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Each conversation of ``messages`` (``conv_id``, ``turn``, ``role``, ``text``) with its faults and its repair.

    Afterwards an optional system message comes first and user and assistant take
    turns, the assistant last; or nothing is left.  Keeping a message costs 0,
    giving it to the user or assistant 1, deleting it 2 and inserting an empty one 5;
    a truncated message that stays costs 5 more.  Blank and repeated messages go.

    One row a conversation: ``gaps`` (turns missing between the first and the
    last), ``blank``, ``duplicate`` and ``truncated`` messages by their first fault,
    ``illegal`` (neighbours whose roles may not follow each other), the ``cost``,
    the edits in order as letters (``audit``: K, R, D, I; of equally cheap ones the
    first in ASCII order), and the messages after them (``repaired``).

    Messages are taken by turn, those without one first, then by role and text.
    A null role or text counts as a space, so the message is blank or has no
    role.  A null ``conv_id`` is one conversation.  Tasks take conversations one
    after the other from sorted rows; the repaired conversation is one value, so a
    single one has to fit into a task.  Other columns are ignored.
    """
    space = F.lit(" ")
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"),
                           F.coalesce("text", space).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    kind = rows.schema["conv_id"].dataType.simpleString()

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        message = pa.struct([("role", pa.string()), ("text", pa.string())])
        open_id, turns, roles, texts, done, schema = None, [], [], [], [], None

        def close() -> None:
            if roles:
                done.append({"conv_id": open_id, **repair(turns, roles, texts)})

        for batch in batches:
            schema = schema or pa.schema([batch.schema.field("conv_id"), *[(name, pa.int64()) for name in numbers],
                                          ("audit", pa.string()), ("repaired", pa.list_(message))])
            for conv_id, turn, role, text in zip(*[column.to_pylist() for column in batch.columns]):
                if conv_id != open_id:
                    close()
                    open_id, turns, roles, texts = conv_id, [], [], []
                turns.append(turn)
                roles.append(role)
                texts.append(text)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done.clear()
        close()
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)

    return rows.mapInArrow(repaired, f"conv_id {kind}, " + ", ".join(f"{name} long" for name in numbers)
                           + ", audit string, repaired array<struct<role: string, text: string>>")
