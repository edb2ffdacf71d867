"""Secrets, resampling, radix ranks and the manifest, against brute force on small rows."""

import hashlib
import math
import os
import random
import re
import string
import zlib

import pytest
from pyspark.sql import functions as F

from loglens.llm import jobs
from loglens.llm.importance import resample
from loglens.llm.merkle import document_digest, fold, merkle_manifest
from loglens.llm.radix_sort import with_rank
from loglens.llm.secrets import ALLOWED, find_secrets, random_spans

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, secrets string, rank string"


def docs_of(spark, texts, langs=("en",)):
    """Documents with two columns named like results."""
    rows = [(i, text, langs[i % len(langs)], "web", len(text or ""), "own", "own") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


# Secrets -----------------------------------------------------------------

# Everything that looks like a credential here is made up for the test.
KEY = "zX9qP2mL7vR4tK8wB3nD6sF1"
SECRETS = {
    f'token = "{KEY}" and on': [("assign", 0, 33)],
    f"Éa API_KEY:{KEY}": [("assign", 3, 35)],
    "password: short, secret=token : 'abcdefghijklm'": [],
    "AKIAABCDEFGHIJKLMN AKIASHORT": [("access", 0, 18)],
    "deadbeef00deadbeef DEADBEEF": [("hex", 0, 18)],
    "token=deadbeef00deadbeef": [("assign", 0, 24), ("hex", 6, 24)],
    f"use {KEY} now": [("entropy", 4, 28)],
    "see some_long_function_name_here, /usr/share/doc/2024/report or donaudampfschifffahrt": [],
    "4111-1111-1111-1111-0123456789 6BA7B814-9DAD-11D1-80B4-00C04FD430C8": [],
    "": [],
    None: [],
}


def test_secrets_of_each_kind(spark):
    rows = find_secrets(docs_of(spark, SECRETS)).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r["secrets"]] for r in rows] == list(SECRETS.values())


def test_the_allow_list_can_grow(spark):
    docs = docs_of(spark, [f"use {KEY} now", f"token={KEY}"])
    rows = find_secrets(docs, [*ALLOWED, "zX9.*"]).orderBy("doc_id").collect()
    assert [len(r["secrets"]) for r in rows] == [0, 1]
    assert find_secrets(docs.limit(0)).count() == 0


def test_sliding_entropy_equals_that_of_each_window():
    draw = random.Random(4)
    for _ in range(200):
        text = "".join(draw.choices(string.ascii_letters[: draw.choice([2, 8, 52])], k=draw.randrange(60)))
        covered = set()
        for start in range(len(text) - 19):
            window = text[start : start + 20]
            bits = -sum(window.count(c) / 20 * math.log2(window.count(c) / 20) for c in set(window))
            if bits >= 3.05:
                covered.update(range(start, start + 20))
        assert {i for a, b in random_spans(text, 3.05) for i in range(a, b)} == covered


def test_long_strings_take_no_longer_a_character(spark):
    texts = ["aB" * 400_000 + "0x", "A1_" * 300_000 + "!", "token" * 200_000]
    assert [len(r["secrets"]) for r in find_secrets(docs_of(spark, texts)).orderBy("doc_id").collect()] == [0, 0, 0]


def test_secrets_report_lists_known_forms_apart(spark, odd_dir):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).collect()}
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for row in jobs.secrets_job(spark, odd_dir).collect():
        text = texts[row["doc_id"]]
        found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(text) if len(m[1]) >= 12]
        found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == tuple(sum(k == kind for _, k, _ in found) for kind in range(3))
        assert row["base_sha256"] == hashlib.sha256(",".join(s for *_, s in sorted(found)).encode()).hexdigest()
        assert {s for *_, s in found} <= set(row["spans"].split(","))


# Ranks and resampling ----------------------------------------------------


@pytest.mark.parametrize("low, high", [(0, 0), (-3, 3), (0, 10**6), (-(2**63), 2**63 - 1)])
def test_radix_ranks_equal_a_sort(spark, low, high):
    draw = random.Random(high)
    rows = [(draw.choice([low, high, draw.randint(low, high)]), draw.randint(-9, 9), i) for i in range(700)]
    table = spark.createDataFrame(rows, "a long, b long, rank long").repartition(5)
    got = with_rank(table, [("a", True), ("b", False)], digit_bits=11, chunk_bits=5).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(a, b, i + 1) for i, (a, b) in enumerate(sorted(((a, b) for a, b, _ in rows), key=lambda r: (-r[0], r[1])))]
    assert with_rank(table.limit(0), [("a", True)]).count() == 0


def resampled(docs, target, percent, seed, least):
    """Plain reading of what ``resample`` returns."""

    def buckets(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [zlib.crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)]

    corpus, wanted = [0] * 10_000, [0] * 10_000
    for counts, texts in ((corpus, docs.values()), (wanted, target)):
        for text in texts:
            for bucket in buckets(text):
                counts[bucket] += 1
    all_corpus, all_wanted = sum(corpus) + 10_000, sum(wanted) + 10_000
    gains = [math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_wanted))) for s, t in zip(corpus, wanted)]
    rows = {}
    for doc_id, text in docs.items():
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in buckets(text))
        rows[doc_id] = [len(buckets(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((doc_id for doc_id in rows if rows[doc_id][0] >= least), key=lambda d: (-rows[d][2], d))
    for rank, doc_id in enumerate(able[: len(able) * percent // 100], 1):
        rows[doc_id][3] = rank
    return sorted((doc_id, *row) for doc_id, row in rows.items())


def test_resampling_equals_a_plain_reading(spark):
    draw = random.Random(6)
    words = ["Wort", "été", "K9", "the", "x", "naïve", "HOUSE", "ſ", "中文", "\x00", "#"]
    texts = [None, "", "  ", "word " * 30_000, *("".join(draw.choice(words) + draw.choice(" \n-.") for _ in range(draw.randrange(40))) for _ in range(300))]
    target = [None, "", "Wort Wort house", "the K9"]
    got = resample(docs_of(spark, texts), docs_of(spark, target), 30, 7, least_words=5)
    assert sorted(map(tuple, got.collect())) == resampled(dict(enumerate(texts)), target, 30, 7, 5)
    none = docs_of(spark, texts).limit(0)
    assert resample(none, none, 30, 7).count() == 0
    twice = docs_of(spark, ["the house of many words"] * 2).withColumn("doc_id", F.lit(None).cast("long"))
    assert sorted(r["rank"] for r in resample(twice, none, 100, 7, least_words=1).collect()) == [1, 2]


def test_resampling_prefers_the_target(spark):
    draw = random.Random(8)
    texts = [" ".join(draw.choices(["sun", "sea"] if i % 5 == 0 else ["tax", "law"], k=30)) for i in range(500)]
    rows = resample(docs_of(spark, texts), docs_of(spark, ["sun sea sun"]), 10, 1).where("rank is not null").collect()
    assert len(rows) == 50 and all(r["doc_id"] % 5 == 0 for r in rows)


# Manifest ----------------------------------------------------------------


def root_of(digests):
    while len(digests) > 1:
        digests = [hashlib.sha256("".join(digests[i : i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]
    return digests[0]


def digest_of(doc_id, text, lang, source, n_chars):
    fields = [None if v is None else str(v).encode() for v in (doc_id, source, lang, n_chars, text)]
    return hashlib.sha256(b"".join(b"-" if v is None else b"%d:%s" % (len(v), v) for v in fields)).hexdigest()


@pytest.mark.parametrize("block_levels, langs", [(3, ("en", None, "é", "de", "en", "en")), (12, ("en",))])
def test_manifest_equals_trees_built_in_memory(spark, block_levels, langs):
    texts = [None, "", "ä" * 9, "same", "same", *map(str, range(40))]
    docs = docs_of(spark, texts, langs)
    changed = F.col("n_chars") + F.when(F.col("doc_id") == 7, 1).otherwise(0)
    leaves = docs.withColumns({"leaf": document_digest(), "received": document_digest(n_chars=changed)})
    rows = merkle_manifest(leaves, block_levels).orderBy("doc_id").collect()

    own = [digest_of(r["doc_id"], r["text"], r["lang"], r["source"], r["n_chars"]) for r in docs.orderBy("doc_id").collect()]
    trees = {lang: [d for i, d in enumerate(own) if langs[i % len(langs)] == lang] for lang in langs}
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    root = root_of([root_of(trees[lang]) for lang in order])
    assert [(r["doc_id"], r["leaf"], r["subroot"], r["root"]) for r in rows] == [
        (i, d, root_of(trees[langs[i % len(langs)]]), root) for i, d in enumerate(own)
    ]
    assert all(fold(r["leaf"], r["proof"]) == root for r in rows)
    assert [r["doc_id"] for r in rows if r["folded_root"] != root] == [7]


def test_manifest_of_few_and_odd_leaves(spark):
    rows = [(None, None, "b", "b"), (None, None, "a", "a"), (2**60 + 1, None, "c", "c"), (2**60 + 1, None, "c", "x")]
    leaves = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, received string")
    got = merkle_manifest(leaves).collect()
    assert {r["root"] for r in got} == {root_of(["a", "b", "c", "c"])}
    assert sorted((r["doc_id"] or 0, r["folded_root"] == r["root"]) for r in got) == [(0, True), (0, True), (2**60 + 1, False), (2**60 + 1, True)]
    assert merkle_manifest(leaves.limit(0)).count() == 0
    (alone,) = merkle_manifest(leaves.limit(1)).collect()
    assert (alone["root"], alone["proof"]) == (alone["leaf"], [])
