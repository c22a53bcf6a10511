import heapq
import random
import re

from loglens.llm.conversations import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost int"


def slow(messages):
    """Cheapest edits by trying complete edit strings in the order of cost and letters."""
    waiting = [(0, "", 0, "")]
    while True:
        cost, edits, at, roles = heapq.heappop(waiting)
        if at == len(messages) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        steps = [("I", 5, at, roles + role) for role in "ua"]
        if at < len(messages):
            message = messages[at]
            steps.append(("D", 2, at + 1, roles))
            if message != "!":
                more = 5 * message.isupper()
                steps += [("R", 1 + more, at + 1, roles + role) for role in "ua"] + [("K", more, at + 1, roles + message.lower())]
        for letter, more, after, written in steps:
            if re.fullmatch("s?(ua)*u?", written):
                heapq.heappush(waiting, (cost + more, edits + letter, after, written))


def test_edits_are_the_cheapest_and_first():
    rnd = random.Random(2)
    for _ in range(400):
        messages = "".join(rnd.choice("suauauaSUAx!") for _ in range(rnd.randrange(12)))
        assert cheapest_edits(messages) == slow(messages), messages


def test_long_conversation():
    cost, edits = cheapest_edits("ua" * 30_000 + "u" + "ua" * 30_000)
    assert cost == 2 and edits.count("D") == 1 and len(edits) == 120_001


def test_repaired_messages(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Hi."), (1, 4, "assistant", "Hi."),
        (2, None, None, None), (2, 0, "user", "Cut off"), (2, 1, "assistant", "Why?\n"),
        (3, 0, "assistant", " \n"), (None, 2, "user", "One."), (None, 3, "user", "Two."),
    ]
    table = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    got = {r["conv_id"]: r for r in repair_conversations(table).collect()}
    assert len(got) == 4
    assert tuple(got[1])[1:8] == (2, 0, 1, 0, 1, 2, "KKKD")
    assert [tuple(m) for m in got[1]["repaired"]] == [("system", "Be brief."), ("user", "Hello?"), ("assistant", "Hi.")]
    assert tuple(got[2])[1:8] == (0, 1, 0, 1, 1, 6, "DDD")
    assert tuple(got[3])[1:] == (0, 1, 0, 0, 0, 2, "D", [])
    assert tuple(got[None])[1:8] == (0, 0, 0, 0, 1, 1, "KR")
    assert [tuple(m) for m in got[None]["repaired"]] == [("user", "One."), ("assistant", "Two.")]


def test_no_messages(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
