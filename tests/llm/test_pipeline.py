"""The whole pipeline over a small made-up corpus whose duplicates, leaks and poor texts are known."""

import random
import tempfile

import corpus_pipeline

WORDS = [f"{a}{b}" for a in "bar cor del fen gil hum jas kel lor mer".split() for b in "an el is om ut yr ash ock und ive".split()]
LEAK = "The ferry leaves the northern harbour at nine and reaches the island shortly before noon"


def test_pipeline_drops_what_it_should(spark):
    rnd = random.Random(3)

    def good():
        return " ".join(" ".join(rnd.choices(WORDS, k=9)).capitalize() + "." for _ in range(12))

    texts = [good() for _ in range(240)]
    poor = {i for i in range(240) if i % 4 == 3}
    for i in poor:
        texts[i] = " ".join("".join(rnd.choices("#$%0123456789|", k=3)) for _ in range(90))
    copies = {200: 0, 201: 0, 204: 1}
    for copy, first in copies.items():
        texts[copy] = texts[first]
    leaking = {8, 16}
    for i in leaking:
        texts[i] = f"{texts[i]} {LEAK}. {good()}"
    tables = tempfile.mkdtemp(prefix="loglens-pipeline-")
    rows = [(i, t, f"s{i % 2}", "en") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(f"{tables}/documents.parquet")
    labels = [(i, int(i not in poor), 0) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")

    docs = spark.read.parquet(f"{tables}/documents.parquet")
    gone = {"quality": poor, "near_duplicates": set(copies), "decontamination": leaking}
    left = set(range(240))
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, tables).checkpoint()
        left -= gone[name]
        assert sorted(r["doc_id"] for r in docs.collect()) == sorted(left), name
        assert docs.columns == ["doc_id", "text", "source", "lang"]

    result = corpus_pipeline.run(spark, tables).collect()
    assert {r["doc_id"] for r in result} <= left and len(result) > len(left) / 2
    assert all(r["text"] == texts[r["doc_id"]] for r in result)
    assert {r["shard"] for r in result} == set(range(8))
