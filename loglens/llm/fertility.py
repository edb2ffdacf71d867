"""Quality rules on how well public vocabularies fit a text.

A tokenizer spends few, varied tokens on the prose that its vocabulary was made
from.  Text that is broken, encoded or padded with symbols takes more tokens per
character, falls back to single bytes, or uses few different tokens.  What is
usual differs between languages, so each language has its own bands, drawn from
all its documents.  A second vocabulary, made from many languages, also fits those
that the first one can only spell.
"""

import base64
import os
import unicodedata
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import small_side, stored
from .word_encoder import KNOWN_WORDS, slices

#: Words a text needs, and hundredths of its words that may lie in repeated 3-word windows.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Width of the bands: spreads (from the lower to the upper quartile) off the median.
#: The narrowest whole number that loses under 1 % of the good texts among labelled ones.
SPREADS = 3.0
#: Tokens over which variety is measured; every text with enough words has as many.
WINDOW = LEAST_WORDS
#: Share of byte tokens that any text may have, whatever is usual for its language.
SPARE_BYTES = 0.05
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
MEASURES = ("chars_per_token", "byte_share", "token_entropy", "chars_per_multi_token")
#: Where the multilingual vocabulary splits a text before it looks for tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def piece_path(folder: str | None = None) -> str:
    """A vocabulary with byte fallback in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def multilingual_path(folder: str | None = None) -> str:
    """A vocabulary of many languages in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class Pieces:
    """Token ids of words under a vocabulary with byte fallback; frequent words are kept."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.vocab_size())])
        self.known: dict[str, bytes] = {}

    def encode(self, words: list[str]) -> list[bytes]:
        new = [w for w in words if w not in self.known]
        coded = {w: array("I", ids).tobytes() for w, ids in zip(new, self.model.encode(new, num_threads=1))} if new else {}
        found = [coded[w] if w in coded else self.known[w] for w in words]
        if len(self.known) + len(coded) > KNOWN_WORDS:
            self.known.clear()
        self.known.update(coded)
        return found


class TokenCounts:
    """Numbers of tokens of words under a byte-level vocabulary; frequent words are kept."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.model = tiktoken.Encoding("multilingual", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, int] = {}

    def count(self, words: list[str]) -> np.ndarray:
        new = {w: len(self.model.encode_ordinary(f" {w}")) for w in words if w not in self.known}
        found = np.array([new[w] if w in new else self.known[w] for w in words], np.int64)
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
        self.known.update(new)
        return found


@lru_cache(maxsize=1)
def vocabularies(path: str, multilingual: str) -> tuple[Pieces, TokenCounts]:
    """The worker's vocabularies, kept between tasks."""
    return Pieces(path), TokenCounts(multilingual)


def script(text: str | None) -> str:
    """The script of most letters of ``text``, as Unicode names it; empty without letters."""
    found: Counter[str] = Counter()
    for char, count in Counter(text or "").items():
        if char.isalpha():
            found[unicodedata.name(char, "").split(" ")[0]] += count
    return max(found, key=lambda name: (found[name], name), default="")


def repeated_words(words: np.ndarray) -> int:
    """Words (given as numbers) in 3-word windows that occur twice or more, first occurrences included."""
    if len(words) < 4:
        return 0
    _, words = np.unique(words, return_inverse=True)
    width = int(words.max()) + 1
    pairs = np.unique(words[:-2] * width + words[1:-1], return_inverse=True)[1]
    _, window, counts = np.unique(pairs * width + words[2:], return_inverse=True, return_counts=True)
    often = np.flatnonzero(counts[window] > 1)
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[often + shift] = True
    return int(inside.sum())


def token_entropy(tokens: np.ndarray) -> float:
    """Mean entropy of the tokens in windows of ``WINDOW``, as a share of its greatest value.

    The entropy of a whole text depends on its length, that of equal windows doesn't.
    They lie side by side; the last one ends with the text and may overlap the one before.
    """
    width = min(WINDOW, len(tokens))
    if width < 2:
        return 0.0
    windows = tokens[: len(tokens) // width * width].reshape(-1, width)
    if len(tokens) % width:
        windows = np.vstack([windows, tokens[-width:]])
    windows = np.sort(windows, axis=1)
    first = np.ones(windows.shape, bool)
    first[:, 1:] = windows[:, 1:] != windows[:, :-1]
    counts = np.diff(np.append(np.flatnonzero(first), windows.size))
    return float((counts * np.log2(width / counts)).sum() / (windows.size * np.log2(width)))


def _measure(texts: pa.Array, vocabulary: Pieces, multilingual: TokenCounts) -> dict[str, list]:
    """Counts and vocabulary measures of each text."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded, bounds = words.flatten().dictionary_encode(), words.offsets.to_numpy()
    kinds, index = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    ids, multi_tokens = vocabulary.encode(kinds), multilingual.count(kinds)
    real = np.array([kind != "" for kind in kinds], bool)
    rows: dict[str, list] = {name: [] for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *MEASURES)}
    for text, start, end in zip(texts.to_pylist(), bounds[:-1], bounds[1:]):
        text = text or ""
        own = index[start:end]
        own = own[real[own]] if len(own) else own
        chars = len(text) - sum(map(text.count, WHITE_SPACE))
        lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
        tokens = np.frombuffer(b"".join(map(ids.__getitem__, own.tolist())), "<u4")
        values = (
            len(own),
            chars,
            sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)),
            repeated_words(own),
            chars / len(tokens) if len(tokens) else 0.0,
            float(vocabulary.is_byte[tokens].mean()) if len(tokens) else 0.0,
            token_entropy(tokens),
            chars / int(multi_tokens[own].sum()) if len(own) else 0.0,
        )
        for column, value in zip(rows.values(), values):
            column.append(value)
    return rows


def judge_fertility(docs: DataFrame, vocabulary: str, spreads: float = SPREADS, multilingual: str | None = None) -> DataFrame:
    """Measure every text of ``docs`` (doc_id, text, lang) and say which to keep.

    Words are what ASCII white space separates.  A text fails the base rules with
    fewer than 50 words, or if over half its words lie in repeated 3-word
    windows.  Others are kept if their measures lie in the bands of their
    language: characters per token (under ``vocabulary`` and under ``multilingual``,
    by default the one of ``multilingual_path``) at least, and token entropy (see
    ``token_entropy``) at least, ``spreads`` quartile spreads below the median; byte tokens at most as far above it, or ``SPARE_BYTES``.  The
    bands come from all texts of the language that pass the base rules.

    Returns doc_id, n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier one), n_repeat_words,
    base_failed, kept, and the measures.  A null text has no words.  Texts without
    a language share bands with those of the same script.  Other columns are ignored.
    """
    multilingual = multilingual or multilingual_path()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabularies(vocabulary, multilingual)
        for batch in batches:
            for rows in slices(batch, "text", 4_000_000):
                pairs = zip(rows["lang"].to_pylist(), rows["text"])
                group = pa.array([lang or f"script {script(text.as_py())}" for lang, text in pairs], pa.string())
                yield pa.RecordBatch.from_pydict({"doc_id": rows["doc_id"], "lang": group, **_measure(rows["text"], *known)})

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    shares = ", ".join(f"{name} double" for name in MEASURES)
    texts = docs.select(F.col("doc_id").cast("long"), "lang", "text")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    measured = stored(
        texts.mapInArrow(measure, f"doc_id long, lang string, {counts}, {shares}").withColumn("base_failed", failed), "fertility"
    )
    quartiles = [F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(f"{name}_usual") for name in MEASURES]
    bands = measured.where(~F.col("base_failed")).groupBy("lang").agg(*quartiles)

    def limit(name: str, sign: int):
        usual = F.col(f"{name}_usual")
        return usual[1] + sign * spreads * (usual[2] - usual[0])

    inside = (
        (F.col("chars_per_token") >= limit("chars_per_token", -1))
        & (F.col("chars_per_multi_token") >= limit("chars_per_multi_token", -1))
        & (F.col("token_entropy") >= limit("token_entropy", -1))
        & (F.col("byte_share") <= F.greatest(limit("byte_share", 1), F.lit(SPARE_BYTES)))
    )
    return measured.join(small_side(bands), "lang", "left").select(
        "doc_id",
        *[c.split()[0] for c in counts.split(", ")],
        "base_failed",
        (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"),
        *MEASURES,
    )
