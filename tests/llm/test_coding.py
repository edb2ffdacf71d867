"""Token ids: encoding, the block coder, token files, packing and edited counts."""

import random
import tempfile

import numpy as np
import pyarrow as pa
import pytest

from loglens.llm.edit_counts import apply_edits, count_tokens
from loglens.llm.id_coder import decode_block, encode_block
from loglens.llm.packing import FirstFit, pack_documents
from loglens.llm.token_files import read_token_files, write_token_files
from loglens.llm.word_encoder import encoder, tokenizer_path

ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "It's O'Neil's 12345", "<|endoftext|> a<|ENDOFTEXT|>b", "ΑΣ Σ İI éÉ e\u0301x 中文 字", "x_y\tb\r\nc!? ***",
    "Straße ŒŸ ª µ", "word " * 9000, "same text", "same text",
]
SCHEMA = "doc_id long, text string, ids string, pack string, n_tokens int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, text, "x", "y", 7) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def whole_ids(text, *end):
    ids = encoder(tokenizer_path()).tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *end], "<u4")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_by_words_equals_encoding_whole_texts(name):
    words = encoder(tokenizer_path(name=name))
    ids, at = words.encode(pa.array(ODD_TEXTS, pa.string()))
    for i, text in enumerate(ODD_TEXTS):
        assert ids[at[i] : at[i + 1]].tolist() == words.tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("size", [0, 1, 255, 5000, 300_001])
def test_blocks_round_trip(size):
    draw = np.random.default_rng(size)
    for ids in (draw.integers(0, 50_000, size), draw.zipf(1.3, size) % 49_408, np.arange(size) % 7, np.zeros(size)):
        assert (decode_block(encode_block(ids.astype("<u4"))) == ids).all()


def test_a_block_far_longer_than_usual_round_trips():
    draw = np.random.default_rng(5)
    ids = np.where(draw.random(12_000_000) < 0.03, draw.integers(0, 49_000, 12_000_000), 7).astype("<u4")
    block = encode_block(ids)
    assert len(block) < 0.05 * ids.nbytes
    assert (decode_block(block) == ids).all()


def test_repetition_is_compressed_and_damage_is_noticed():
    block = encode_block((np.arange(100_000) % 500).astype("<u4"))
    assert len(block) < 100_000
    for at in (0, 9, 21, len(block) // 2, len(block) - 1):
        with pytest.raises(ValueError):
            decode_block(block[:at] + bytes([block[at] ^ 255]) + block[at + 1 :])
    with pytest.raises(ValueError):
        decode_block(block[:10])


@pytest.mark.parametrize("block_ids", [1, 1 << 20])
def test_token_files_return_every_document_in_order(spark, docs, block_ids):
    path = tempfile.mkdtemp(prefix="loglens-tokens-") + "/files"
    write_token_files(docs, path, tokenizer_path(), 2, block_ids)
    start = 0
    for row, text in zip(read_token_files(spark, path).orderBy("doc_id").collect(), ODD_TEXTS, strict=True):
        ids = whole_ids(text, 2)
        assert (row["start"], row["n_tokens"], bytes(row["ids"])) == (start, len(ids), ids.tobytes())
        start += len(ids)


def test_first_fit_equals_trying_every_sequence():
    lengths = sorted(random.Random(3).choices(range(1, 101), k=400), reverse=True)
    fit, filled = FirstFit(100), []
    for length in lengths:
        at = next((i for i, used in enumerate(filled) if used + length <= 100), len(filled))
        filled += [0] * (at == len(filled))
        assert fit.place(length) == (at, filled[at])
        filled[at] += length


@pytest.mark.parametrize("group_docs", [2, 4096])
def test_packing_places_every_id_once(docs, group_docs):
    packed = pack_documents(docs, tokenizer_path(), 1, length=64, group_docs=group_docs).collect()
    for i, text in enumerate(ODD_TEXTS):
        pieces = sorted((r for r in packed if r["doc_id"] == i * 3), key=lambda r: r["start"])
        assert b"".join(bytes(r["ids"]) for r in pieces) == whole_ids(text, 1).tobytes()
    for sequence in {r["sequence_id"] for r in packed}:
        own = sorted((r for r in packed if r["sequence_id"] == sequence), key=lambda r: r["offset"])
        assert [r["offset"] for r in own] == [sum(r["length"] for r in own[:k]) for k in range(len(own))]
        assert sum(r["length"] for r in own) <= 64


def test_counts_follow_random_edits(spark):
    draw = random.Random(5)
    rows, edited = [], []
    for doc in range(150):
        text = "".join(draw.choices(["word ", "Any, ", "x", "\n", " ", "é", "12 "], k=draw.choice([0, 3, 300, 3000])))
        edits, new, done = [], "", 0
        for start in sorted(draw.sample(range(len(text) + 1), min(len(text) + 1, draw.randint(0, 5)))):
            removed = draw.choice([0, 1, 4, 700])
            if start >= done:
                inserted = draw.choice(["", "new", " ", "a b\nc"])
                edits.append((start, removed, inserted))
                new, done = new + text[done:start] + inserted, min(start + removed, len(text))
        rows.append((doc, text, edits))
        edited.append(new + text[done:])
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start: long, removed: long, inserted: string>>")
    found = apply_edits(count_tokens(docs, tokenizer_path()), tokenizer_path()).orderBy("doc_id").collect()
    for row, text in zip(found, edited, strict=True):
        assert (row["text"], row["n_tokens"]) == (text, len(whole_ids(text)))
        assert row["count_tree"]["chars"][1] == len(text)
    assert sum(r["n_encoded"] for r in found) < sum(map(len, edited)) / 2


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = tempfile.mkdtemp(prefix="loglens-tokens-") + "/files"
    write_token_files(none, path, tokenizer_path(), 2)
    assert read_token_files(spark, path).count() == 0
    assert pack_documents(none, tokenizer_path(), 1).count() == 0
    assert count_tokens(none, tokenizer_path()).count() == 0


def test_counts_need_a_tokenizer_that_treats_words_on_their_own(spark, docs):
    with pytest.raises(Exception, match="counted on their own"):
        count_tokens(docs, tokenizer_path(name="byte_bpe_50k.json")).collect()
