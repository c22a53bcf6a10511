import random

import pytest

# Made-up words and texts: ordinary rows, then the odd ones every operator has to take.
WORDS = "river stone Garden quick light paper ocean summer winter glass wooden bright small letter music".split()
SCHEMA = ("doc_id long, text string, source string, size long, score double, shard int, fingerprint string, "
          "component_id long, edits int, _rows int")


def sentence(rnd, words):
    return " ".join(rnd.choice(WORDS) + str(rnd.randrange(40)) for _ in range(words))


def made_rows(seed=5, rows=60):
    rnd = random.Random(seed)
    texts = ["\n".join([sentence(rnd, 9), "All rights RESERVED", sentence(rnd, rnd.randrange(1, 40))])
             for _ in range(rows)]
    texts += [None, "", " \t\n ", "\n\n", "one", "Über ÉTÉ été", texts[0], texts[0], texts[1] + " more",
              sentence(rnd, 30_000)]
    made = [(i, t, None if i % 13 == 0 else f"s{i % 3}", 1, 0.5, 9, "x", 7, 3, 1) for i, t in enumerate(texts)]
    return [*made, made[2], made[2]]


@pytest.fixture(scope="session")
def odd_rows():
    return made_rows()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
