"""Stages of the corpus pipeline on small rows."""

import random

import corpus_pipeline


def test_a_long_passage_stays_only_where_it_first_occurs(spark, tables_dir):
    draw = random.Random(9)

    def line(n):
        return " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))

    passage, short = line(51), line(50)
    own = [line(100) for _ in range(4)]
    texts = [own[0], *(f"{text}\n{passage}\n{short}" for text in own[1:]), f"{own[1]}\n{passage}\n{short} more"]
    rows = [(i, text, "en", "web", len(text)) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.remove_near_duplicates(spark, docs, tables_dir).orderBy("doc_id")
    want = [own[0], texts[1], f"{own[2]}\n{short}", f"{own[3]}\n{short}"]
    assert [tuple(r) for r in got.collect()] == [(i, text, "en", "web", len(text)) for i, text in enumerate(want)]


def test_stages_take_odd_rows_and_keep_clean_documents(spark, tables_dir):
    draw = random.Random(2)
    own = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(60)) for _ in range(20)]
    texts = [None, "", " \n", *own, own[0], own[0]]
    rows = [(i, text, None if i % 3 else "en", None if i % 4 else "web", None) for i, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    for stage in (corpus_pipeline.remove_repeated_lines, corpus_pipeline.remove_near_duplicates):
        docs = stage(spark, docs, tables_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(r["doc_id"] for r in docs.collect()) == list(range(23))
    none = spark.createDataFrame([], schema)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, tables_dir).count() == 0
