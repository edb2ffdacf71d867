"""The whole pipeline on a small folder of tables that the test builds."""

import random
from collections import defaultdict

import corpus_pipeline


def test_pipeline_places_clean_distinct_documents_whole(spark, tmp_path):
    draw = random.Random(12)

    def text(i):
        sentences = [" ".join(draw.choices([f"plain{k}" for k in range(400)], k=9)) for _ in range(8)]
        if i % 4 == 0:  # made-up insults for the test
            sentences[3] += draw.choice([" blockhead", " numbskulls", " numbskull"])
        return ". ".join(sentences)

    texts = [text(i) for i in range(400)]
    copies = [texts[1], texts[1] + " end", texts[2]]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 3}" if i % 5 else None, None) for i, t in enumerate([*texts, *copies, None, "", "long " * 50_000])]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(300)] + [(None, None, 1), (5000, 0, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r["doc_id"] for r in docs.collect()}
    clean = {i for i in range(406) if i >= 400 or i % 4}
    assert len(kept["toxicity"] ^ clean) <= 4
    assert kept["line_dedup"] == kept["toxicity"]
    assert kept["line_dedup"] - kept["near_dedup"] == {400, 401, 402}

    pieces, sequences = defaultdict(int), defaultdict(list)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    for r in packed:
        assert len(r["ids"]) == 4 * r["length"]
        pieces[r["doc_id"], r["doc_tokens"]] += r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    # A document may come several times, each time whole.
    assert pieces and all(placed % tokens == 0 for (_, tokens), placed in pieces.items())
    assert {doc_id for doc_id, _ in pieces} <= kept["near_dedup"]
    assert len(pieces) > len(kept["near_dedup"]) / 3
    for places in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(places))]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 2048
