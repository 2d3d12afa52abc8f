"""Stages of the corpus pipeline on rows whose ids are missing or repeated. All texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string"


def made_up_text(seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(60))


def test_one_copy_of_repeated_rows_stays(spark, scratch):
    a, b, c, d = map(made_up_text, range(4))
    rows = [(1, a), (1, a), (None, b), (None, b), (None, c), (9, c), (7, c), (None, d), (5, "short"), (5, "other")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch)
    left = corpus_pipeline.cut_repeats(spark, kept, scratch)
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(1, a), (None, b), (7, c), (None, d), (5, "short"), (5, "other")], key=str)


def test_leaks_without_an_id_are_dropped(spark, scratch):
    leaked, clean, item = map(made_up_text, range(3))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(None, f"{leaked} {item}"), (None, clean), (3, item), (3, clean)], SCHEMA)
    left = corpus_pipeline.drop_leaks(spark, docs, scratch)
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(None, clean), (3, clean)], key=str)


def stage_tables(spark, folder: str, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, made_up_text(50))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")


def test_all_stages_keep_columns_whose_names_they_use(spark, scratch):
    names = ["score", "row_key", "row", "starts", "ends", "component_id", "column_0", "a b"]
    good = lambda i: f"{made_up_text(i).capitalize()}."
    rows = [(i, good(i) if i % 2 else "7 7 7 7 7 7", *(f"{name} {i}" for name in names), 5) for i in range(40)]
    rows += [(99, good(1), *names, 5), (None, None, *names, 5)]
    stage_tables(spark, scratch, rows, "doc_id long, text string, " + ", ".join(f"`{n}` string" for n in names) + ", n_chars int")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, scratch)
        assert left.columns == docs.columns
        docs = spark.createDataFrame(left.collect(), left.schema)
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) - {None} == set(range(1, 40, 2))
    assert all(kept[i][name] == f"{name} {i}" for i in range(1, 40, 2) for name in names)
    assert all(kept[i].text == good(i) and kept[i].n_chars == len(good(i)) for i in range(1, 40, 2))
    encoded = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(encoded) == set(kept) and all(r.n_tokens == len(r.ids) for r in encoded.values())


def test_all_stages_take_an_empty_table(spark, scratch):
    stage_tables(spark, scratch, [], "doc_id long, text string, lang string, source string, n_chars long")
    assert corpus_pipeline.run(spark, scratch).collect() == []
