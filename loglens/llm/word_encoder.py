"""Token ids of whole batches of texts with a tokenizer of the ``tokenizers`` library."""

import ctypes
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

#: Words whose ids are kept between batches, per Python worker.
KNOWN_WORDS = 400_000
#: Letters that are one code point in lower case and in composed form.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = ".,;:!?|*&%$#()"
_PLAIN = re.compile(rf"[{_LETTERS}]+|[{_MARKS}]+")
_PROBES = ("word", "Straße", "NAÏVE", "thing.", "Été,", "x!?", "***", "don't.", "3x!", "a-b,", "(x)")


def tokenizer_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def encoder(path: str) -> "WordEncoder":
    """The worker's encoder for a vocabulary file, kept between tasks."""
    return WordEncoder(path)


class WordEncoder:
    """Encodes texts word by word where the tokenizer treats words independently.

    A tokenizer that drops white space gives a text the ids of its words, one
    after the other.  Natural text repeats its words, so each distinct word of
    a batch is encoded once and the ids of the texts are gathered from those.
    Punctuation that follows a word counts as a word of its own.
    A tokenizer for which a probe shows otherwise gets the whole texts.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.by_word = self._encode("a b\nc") == self._encode("a") + self._encode("b") + self._encode("c")
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.as_bytes = {ord(c): level.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xDF, 0x100))}
        self.shortcut = self.by_word and all(self._probe(word) for word in _PROBES)

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _plain(self, run: str) -> bytes:
        """Ids of a run of letters or of punctuation, straight from the model."""
        run = run.lower()
        return array("I", [t.id for t in self.model.tokenize(run if run.isascii() else run.translate(self.as_bytes))]).tobytes()

    def _probe(self, word: str) -> bool:
        """Whether the tokenizer, too, treats the parts of ``word`` on their own."""
        parts = _apart(pa.array([word]))[0].as_py().split(" ")
        return b"".join(self._plain(p) if _PLAIN.fullmatch(p) else self._encode(p) for p in parts) == self._encode(word)

    def _word(self, word: str) -> bytes:
        ids = self._plain(word) if self.shortcut and _PLAIN.fullmatch(word) else self._encode(word)
        if len(self.known) >= KNOWN_WORDS:
            self.known.clear()
        self.known[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text starts in it (one more entry for the end)."""
        texts = pc.fill_null(texts, "")
        if self.by_word:
            texts = pc.replace_substring(texts, "\n", " ")
            words = pc.split_pattern(_apart(texts) if self.shortcut else texts, " ")
            coded, bounds = words.flatten().dictionary_encode(), words.offsets.to_numpy()
            known = self.known.get
            # By way of numpy, strings take a tenth of the time of to_pylist.
            distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
            table = [known(word) or self._word(word) for word in distinct]
            found = pa.array(table, pa.large_binary()).take(coded.indices)
        else:
            found = pa.array(map(self._encode, texts.to_pylist()), pa.large_binary())
            bounds = np.arange(len(texts) + 1)
        _, ends, ids = found.buffers()
        ends = np.frombuffer(ends, np.int64, len(found) + 1) // 4 if len(found) else np.zeros(1, np.int64)
        return np.frombuffer(ids or b"", "<u4", ends[-1]), ends[bounds]


def _apart(texts: pa.Array) -> pa.Array:
    """``texts`` with a space between each word and the punctuation that ends it."""
    return pc.replace_substring_regex(texts, rf"([{_LETTERS}])([{_MARKS}]+)( |$)", r"\1 \2\3")


def give_back_memory() -> None:
    """Return freed memory to the system, which a worker would else keep from one stage to the next."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, column: str, size: int = 4_000_000):
    """``batch`` in runs of rows whose texts take about ``size`` bytes together, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)
