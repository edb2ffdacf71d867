"""Duplicates, lines, quality, toxicity, mixing and URLs, against brute force on small rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import near_dedup
from loglens.llm.exact_dedup import exact_duplicates
from loglens.llm.fertility import judge_fertility, piece_path
from loglens.llm.line_dedup import FEWEST_BITS, MOST_BITS, SeenTwice, bits_for, drop_repeated_lines
from loglens.llm.mixing import mix_sources
from loglens.llm.near_dedup import near_duplicate_groups
from loglens.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity, train_toxicity
from loglens.llm.url_filter import filter_urls
from loglens.plans.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, node string, key string"


def frame(spark, texts):
    rows = [(i, text, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, "n", "k") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)
    vocabulary = [f"w{i}" for i in range(300)]
    found = [None, "", " \n", "One", "one", "a b", "A  b", "a b c"]
    for family in range(12):
        base = draw.choices(vocabulary, k=draw.choice([5, 60, 200]))
        for _ in range(12 if family else 60):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            found.append(draw.choice([" ", "  "]).join(copy[:20]) + "\n" + " ".join(copy[20:]))
    return found + found[20:40]


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_near_duplicate_groups(spark, texts, words, percent):
    sets = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = near_duplicate_groups(frame(spark, texts), words, percent).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]


def test_large_circles_lose_no_link(spark, texts, monkeypatch):
    """All texts in one circle with small blocks, so that most are strays."""
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 8)
    compared, compare = [], near_dedup._compared

    def noted(docs, cells, *limits):
        compared.append(cells.count())
        return compare(docs, cells, *limits)

    monkeypatch.setattr(near_dedup, "_compared", noted)
    docs = frame(spark, texts)
    groups = near_duplicate_groups(docs, 3, 85).where("n_shingles > 0").collect()
    compared.clear()
    circle = spark.createDataFrame([(3, r["doc_id"], r["n_shingles"]) for r in groups], "leader long, node long, n_shingles long")
    found = dict(connected_components(near_dedup._links(docs, circle, 3, 85)).collect())
    assert {r["doc_id"]: found.get(r["doc_id"], r["doc_id"]) for r in groups} == {r["doc_id"]: r["component_id"] for r in groups}
    assert len(compared) == 2 and compared[1] > len(groups)


def test_exact_duplicates(spark, texts):
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    want = [
        (i, plain.index(t), plain.count(t), plain.index(t) == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(plain)
    ]
    for support in (1e-3, 0.3):
        assert [tuple(r) for r in exact_duplicates(frame(spark, texts), support).orderBy("doc_id").collect()] == want


def test_one_of_several_equal_rows_stays(spark):
    rows = [(1, "x"), (1, "x"), (None, "x"), (None, "y")]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(r["text_sha256"] for r in got if r["kept"]).most_common(1)[0][1] == 1 and sum(r["kept"] for r in got) == 2


def test_filters_grow_with_the_lines():
    assert bits_for(0) == bits_for(1000) == FEWEST_BITS and bits_for(10**12) == MOST_BITS
    lines = FEWEST_BITS // 16 + 1
    assert bits_for(lines) == 2 * FEWEST_BITS
    small = SeenTwice(bits_for(0) // 64)  # one of the parts in which the filters travel, with its share of lines
    hashes = np.random.default_rng(1).integers(0, 2**63, lines // 64).astype(np.uint64)
    for some in np.array_split(hashes, 50):
        small.add(some)
    assert SeenTwice.has(small.twice, hashes).mean() < 0.01


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("limits", [{}, {"filter_bits": 1 << 12}, {"broadcast_lines": 0}], ids=["usual", "full filter", "join"])
def test_repeated_lines(spark, keep_first, limits):
    draw = random.Random(2)
    lines = ["", " ", "Rare", "É", "é", "COMMON line", " common LINE\t", "often", *(f"own {i}" for i in range(60))]
    texts = [None, *("\n".join(draw.choices(lines, [9, 3, 1, 2, 2, 5, 5, 9, *[1] * 60], k=draw.randint(1, 12))) for _ in range(80))]
    key = [[re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r")) for line in (t or "").split("\n")] for t in texts]
    count = Counter(k for keys in key for k in set(keys) if k)
    seen, want = set(), []
    for text, keys in zip(texts, key):
        kept = []
        for line, k in zip((text or "").split("\n"), keys):
            if count[k] < 10 or (keep_first and k not in seen):
                kept.append(line)
            seen.add(k)
        want.append((text and "\n".join(kept), len(keys), len(keys) - len(kept)))
    got = drop_repeated_lines(frame(spark, texts), 10, keep_first, **limits).orderBy("doc_id")
    assert [(r["text"], r["n_lines"], r["n_dropped"]) for r in got.collect()] == want
    assert got.columns == [*frame(spark, texts).columns, "n_lines", "n_dropped"]


def test_fertility_counts_and_verdicts(spark, texts):
    draw = random.Random(4)
    prose = [" ".join(draw.choices("the house of many small green words stands near water and old trees".split(), k=80)) for _ in range(40)]
    # Made-up text of unusual characters, which the vocabulary can only spell in bytes.
    broken = " ".join("".join(draw.choices("𐎀𐎁𐎂𐎃𐎄", k=4)) for _ in range(80))
    cases = [*prose, broken, "x " * 90, None, "a | b\n\na | b\n$"]
    got = judge_fertility(frame(spark, cases), piece_path()).orderBy("doc_id").collect()
    assert all(r["kept"] for r in got[:40] if not r["base_failed"])
    assert not got[40]["base_failed"] and not got[40]["kept"] and got[40]["byte_share"] > 0.5
    assert [tuple(got[i][c] for c in ("n_words", "n_symbols", "n_dup_lines", "n_repeat_words")) for i in (41, 42, 43)] == [
        (90, 0, 0, 90), (0, 0, 0, 0), (7, 3, 1, 6)
    ]


def test_texts_of_few_different_tokens_stand_out_at_any_length(spark):
    draw = random.Random(5)
    words = [a + b for a in "sun moon star wind rain snow fire wood iron gold".split() for b in "light fall field house man way side stone".split()]
    usual = [" ".join(draw.choices(words, k=draw.choice([60, 100, 400, 2000, 5000]))) for _ in range(100)]
    # Made-up text of few words in random order, so that hardly any three of them repeat.
    dull = [" ".join(draw.choices(draw.sample(words, 12), k=60)) for _ in range(10)]
    docs = spark.createDataFrame([(i, text, "en") for i, text in enumerate(usual + dull)], "doc_id long, text string, lang string")
    got = judge_fertility(docs, piece_path()).orderBy("doc_id").collect()
    assert not any(r["base_failed"] for r in got[100:]) and not any(r["kept"] for r in got[100:])
    assert sum(r["kept"] for r in got[:100] if not r["base_failed"]) >= 0.9 * sum(not r["base_failed"] for r in got[:100]) > 30


def test_texts_without_a_language_are_compared_within_their_script(spark):
    draw = random.Random(7)
    latin = "the house of many small green words stands near water and old trees where people often walk together".split()
    cyrillic = "дом стоит возле старой воды где люди часто гуляют вместе под большими зелёными деревьями и долго говорят".split()
    usual = [" ".join(draw.choices(words, k=200)) for words in (latin, cyrillic) for _ in range(40)]
    # Made-up junk: words with symbols stuck on.
    junk = [" ".join(word + draw.choice(["***", "&&&", "%%%"]) for word in draw.choices(latin, k=200)) for _ in range(5)]
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(usual + junk)], "doc_id long, text string, lang string")
    got = judge_fertility(docs, piece_path()).orderBy("doc_id").collect()
    assert not any(r["base_failed"] or r["kept"] for r in got[80:])
    assert all(sum(r["kept"] for r in part) >= 36 for part in (got[:40], got[40:80]))
    assert min(r["chars_per_multi_token"] for r in got[40:80]) > max(r["chars_per_token"] for r in got[40:80])


def test_sentence_places_hold_in_the_text_as_written():
    text = "İİİİ ok. BAD word"  # the first letters become two characters each in lower case
    (start, end, _), = ToxicityModel({"bad\n": 9.0}, -4.0).sentences(text)
    assert text[start:end] == " BAD word"


def test_toxicity_is_learnt_from_documents_and_found_in_sentences(spark):
    draw = random.Random(6)
    texts, toxic = [], []
    for i in range(400):
        sentences = [" ".join(draw.choices([f"plain{k}" for k in range(40)], k=8)) for _ in range(6)]
        toxic.append(int(i % 4 == 0))
        if toxic[-1]:  # made-up insults for the test
            sentences[2] += draw.choice([" blockhead", " numbskulls", " numbskull"])
        texts.append(". ".join(sentences))
    docs = frame(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic)] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels, F.col("doc_id") < 200)
    scores = score_toxicity(docs, model).orderBy("doc_id").collect()
    held_out = range(200, 400)
    assert sum((scores[i]["score"] >= 0.5) == toxic[i] for i in held_out) >= 195
    worst = scores[200]["sentences"][0]
    assert re.search("blockhead|numbskull", texts[200][worst["start"] : worst["end"]])
    assert drop_toxic(docs, model).columns == docs.columns
    assert {r["doc_id"] for r in drop_toxic(docs, model).collect()} == {r["doc_id"] for r in scores if r["score"] < 0.5}
    nothing = train_toxicity(docs, labels.limit(0))
    assert {r["score"] < 0.5 for r in score_toxicity(docs, nothing).collect()} == {True}


def test_mixing_reaches_the_weights(spark):
    rows = [(i, f"text {i:04d}", "big" if i % 10 else "small", 1) for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, chars int")
    mixed = mix_sources(docs, {"big": 0.5, "small": 0.5})
    copies = Counter((r["source"], r["doc_id"]) for r in mixed.collect())
    by_source = defaultdict(int)
    for (source, _), n in copies.items():
        by_source[source] += n
    assert abs(by_source["big"] - 2500) < 250 and abs(by_source["small"] - 2500) < 250
    # Poisson with mean 5: a share of exp(-5) is drawn never.
    assert len([1 for source, _ in copies if source == "small"]) > 480 and max(copies.values()) > 8
    assert Counter((r["source"], r["doc_id"]) for r in mix_sources(docs, {"big": 0.5, "small": 0.5}).collect()) == copies
    assert mixed.columns == docs.columns and mix_sources(docs.limit(0)).count() == 0


def test_mixing_raises_a_tiny_source_to_its_weight(spark):
    rows = [(i, f"text {i:04d}", "small" if i % 100 == 0 else "big") for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies = Counter((r["source"], r["doc_id"]) for r in mix_sources(docs, {"big": 0.5, "small": 0.5}).collect())
    small = [n for (source, _), n in copies.items() if source == "small"]
    # 50 documents with a mean of 50 copies each, whose variance is 50, too.
    assert len(small) == 50 and abs(sum(small) - 2500) < 250 and abs(sum(copies.values()) - 5000) < 400
    assert 20 < sum((n - 50) ** 2 for n in small) / 50 < 100


def test_urls_follow_the_longest_rule_and_then_the_models(spark):
    draw = random.Random(8)
    good = [f"https://site{i}.good.org/news/{draw.randrange(999)}" for i in range(150)]
    bad = [f"http://win{i}.casino.net/bets/{draw.randrange(999)}" for i in range(150)]
    other = ["https://site7.fine.info/news/12", "http://win9.casino.info/bets/12", None, "no scheme", "HTTP://A.Good.ORG?x=/y", "x://sub.good.org/ads/1"]
    rows = [(i, url, "h") for i, url in enumerate([*good, *bad, *other])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = {r["page_id"]: r for r in filter_urls(pages, ["good.org/"], ["casino.net/", "good.org/ads/"]).collect()}
    assert {got[i]["verdict"] for i in range(150)} == {"allow"} and {got[i]["verdict"] for i in range(150, 300)} == {"block"}
    assert [got[300 + i]["verdict"] for i in (0, 1, 2, 5)] == ["allow", "block", "block", "block"]
    assert [(got[300 + i]["host"], got[300 + i]["path"], got[300 + i]["rule"]) for i in (2, 3, 4, 5)] == [
        ("", "", None), ("", "", None), ("a.good.org", "", None), ("sub.good.org", "/ads/1", "good.org/ads/")
    ]


def test_empty_tables(spark):
    none = frame(spark, ["x"]).limit(0)
    assert near_duplicate_groups(none).count() == exact_duplicates(none).count() == drop_repeated_lines(none).count() == 0
    assert judge_fertility(none, piece_path()).count() == 0
    assert filter_urls(spark.createDataFrame([], "page_id long, url string"), ["a.org/"], []).count() == 0
