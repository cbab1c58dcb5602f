"""Stages of the corpus pipeline on documents whose ids are missing or repeated."""

import random

import corpus_pipeline


def prose(seed: int, words: int) -> list[str]:
    chosen = random.Random(seed)
    return [f"word{chosen.randrange(5000)}" for _ in range(words)]


def test_stages_drop_rows_and_not_ids(spark, tmp_path):
    # made-up insults
    item, insults = " ".join(prose(1, 30)), ["blockhead nitwit", "nitwit dunce", "dunce blockhead"]
    near = prose(2, 3000)
    labelled = [(100 + i, " ".join(prose(100 + i, 30) + [insults[i % 3]] * (i % 4 == 0))) for i in range(300)]
    rows = [
        (None, f"toxic {insults[0]}"), (1, f"also {insults[1]}"), (1, "clean one"), (None, "clean two"),
        (None, f"leak {item}"), (2, f"another {item}"), (2, "clean three"),
        (3, " ".join(near)), (3, " ".join([*near, "end"])), (None, " ".join(["start", *near])),
    ]
    folder = str(tmp_path)
    spark.createDataFrame(labelled + rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in labelled], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    left = sorted(r.text for r in docs.collect())
    assert left[:3] == ["clean one", "clean three", "clean two"] and len(left) == 4 and near[5] in left[3]
