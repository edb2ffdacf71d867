"""Corpus jobs over a folder of tables, against a plain reading of what they return."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from loglens.llm import jobs
from loglens.llm.word_encoder import tokenizer_path

SPACE = r"\x20\x09-\x0D"


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    rows = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text").collect()
    return {r["doc_id"]: r["text"] or "" for r in sorted(rows)}


@pytest.fixture(scope="module")
def ids(texts):
    encode = Tokenizer.from_file(tokenizer_path()).encode
    return {doc_id: encode(text, add_special_tokens=False).ids for doc_id, text in texts.items()}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_end_documents_with_2(spark, odd_dir, ids):
    want, start = [], 0
    for doc_id, found in ids.items():
        want.append((doc_id, start, len(found) + 1, crc([*found, 2])))
        start += len(found) + 1
    assert sorted(tuple(r) for r in jobs.token_files_job(spark, odd_dir).collect()) == want


def test_packing_ends_documents_with_1(spark, odd_dir, ids):
    placed = Counter()
    for r in jobs.packing_job(spark, odd_dir).collect():
        whole = [*ids[r["doc_id"]], 1]
        assert r["doc_tokens"] == len(whole)
        assert r["ids_crc32"] == crc(whole[r["start"] : r["start"] + r["length"]])
        placed[r["doc_id"]] += r["length"]
    assert placed == {doc_id: len(found) + 1 for doc_id, found in ids.items()}


def test_lines_of_ten_documents_go(spark, odd_dir, texts):
    def key(line):
        return re.sub("[A-Z]+", lambda m: m[0].lower(), re.sub(rf"^[{SPACE}]+|[{SPACE}]+\Z", "", line))

    documents = Counter(k for text in texts.values() for k in {key(line) for line in text.split("\n")})
    want = []
    for doc_id, text in texts.items():
        lines = text.split("\n")
        kept = [line for line in lines if not key(line) or documents[key(line)] < 10]
        want.append((doc_id, len(lines), len(lines) - len(kept), digest("\n".join(kept))))
    assert sorted(tuple(r) for r in jobs.line_dedup_job(spark, odd_dir).collect()) == want


def test_exact_duplicates_ignore_white_space(spark, odd_dir, texts):
    plain = {doc_id: re.sub(rf"[{SPACE}]+", " ", text) for doc_id, text in texts.items()}
    sizes, first = Counter(plain.values()), {}
    for doc_id, text in plain.items():
        first.setdefault(text, doc_id)
    want = [(d, first[t], sizes[t], first[t] == d, digest(t)) for d, t in plain.items()]
    got = jobs.exact_duplicates_job(spark, odd_dir).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert sorted(tuple(r) for r in got.collect()) == want


def test_fertility_counts(spark, odd_dir, texts):
    want = []
    for doc_id, text in texts.items():
        words = re.findall(rf"[^{SPACE}]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = Counter(line for line in text.split("\n") if re.search(rf"[^{SPACE}]", line))
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want.append((doc_id, len(words), sum(map(len, words)), symbols, sum(lines.values()) - len(lines), len(repeated), failed))
    got = jobs.fertility_job(spark, odd_dir)
    assert got.where("base_failed and kept").count() == 0
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert sorted(tuple(r) for r in got.select(*columns).collect()) == want


def test_url_rules(spark, odd_dir):
    rules = {**dict.fromkeys(jobs.ALLOWED, "allow"), **dict.fromkeys(jobs.BLOCKED, "block")}
    urls = Counter()
    for r in spark.read.parquet(os.path.join(odd_dir, "pages.parquet")).select("page_id", "url").collect():
        match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r["url"] or "")
        host, path = (re.sub("[A-Z]+", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
        fitting = []
        for rule in rules:
            site, _, start = rule.partition("/")
            if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
                fitting.append(rule)
        urls[r["page_id"], host, path, max(fitting, key=len, default=None)] += 1
    got = jobs.url_filter_job(spark, odd_dir).collect()
    assert Counter((r["page_id"], r["host"], r["path"], r["rule"]) for r in got) == urls
    assert all(r["verdict"] == rules.get(r["rule"], r["verdict"]) and r["verdict"] in ("allow", "block") for r in got)


def test_a_fifth_of_the_ids_is_held_out(spark, odd_dir, texts):
    got = jobs.toxicity_job(spark, odd_dir).collect()
    assert {r["doc_id"]: r["held_out"] for r in got} == {d: zlib.crc32(str(d).encode()) % 5 == 0 for d in texts}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in got)
