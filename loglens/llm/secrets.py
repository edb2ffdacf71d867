"""Secrets in texts: known forms, and strings too random to be words.

Known forms are patterns with a least length.  Everything else is judged by its
randomness: a window slides over each long string without spaces, and where the
Shannon entropy of the window's characters reaches the limit of the string's
character class, the text is taken for a key.  Numbers, words, paths and other
harmless strings on an allow-list are left out.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .word_encoder import slices

#: Known forms: kind, pattern, the group that is the secret, and its least length.
FORMS = [
    (
        "assign",
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII),
        2,
        12,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
]
#: The kind of strings found by their entropy.
RANDOM = "entropy"
#: Characters in a window, which is also the least length of a string to judge.
WINDOW = 20
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}")
#: Character classes, narrowest first, and the bits a character from which a window is random.
#: Of random strings of 32 characters, 99 in 100 have a window that reaches them.
CLASSES = [
    (re.compile(r"[0-9a-fA-F]+"), 3.1),
    (re.compile(r"[0-9a-z]+|[0-9A-Z]+"), 3.6),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.85),
]
#: Strings that are no secrets, however random they look; each pattern must fit the whole string.
ALLOWED = [
    r"[0-9+/_=-]+",  # numbers, dates
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUIDs
    # Words, names in code and paths.  Nothing is tried twice, so long strings take no longer.
    r"[+/_=-]*+(?:(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+)++[0-9]*+|[0-9]++)(?:[+/_=-]++|$))++",
]
_SPAN = "array<struct<kind: string, start: long, end: long>>"
# What one more of a character adds to the sum of n * log2(n), by its number before.
# Whole numbers, so that taking it off again leaves no rounding error.
_UNIT = 1 << 32
_GAIN = [round(_UNIT * ((n + 1) * math.log2(n + 1) - (n * math.log2(n) if n else 0))) for n in range(WINDOW)]


def random_spans(text: str, bits: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Start and end of the parts of ``text`` covered by windows of ``bits`` or more a character.

    Each step counts one character out and one in.  ``window`` is at most WINDOW.
    """
    most = _UNIT * window * (math.log2(window) - bits)
    counts: dict[str, int] = defaultdict(int)
    repeated, spans = 0, []
    for end, char in enumerate(text, 1):
        if end > window:
            gone = text[end - window - 1]
            counts[gone] -= 1
            repeated -= _GAIN[counts[gone]]
        repeated += _GAIN[counts[char]]
        counts[char] += 1
        if end >= window and repeated <= most:
            if spans and end - window <= spans[-1][1]:
                spans[-1] = spans[-1][0], end
            else:
                spans.append((end - window, end))
    return spans


def secret_spans(text: str, allowed: re.Pattern) -> list[tuple[str, int, int]]:
    """Kind, start and end of each secret in ``text``, by start, then known forms first."""
    found = sorted(
        (match.start(), order, match.end(), kind)
        for order, (kind, pattern, group, least) in enumerate(FORMS)
        for match in pattern.finditer(text)
        if match.end(group) - match.start(group) >= least
    )
    known, reach, more = iter([*found, (math.inf, 0, 0, "")]), 0, []
    following = next(known)
    for match in _CANDIDATE.finditer(text):
        string = match[0]
        bits = next(bits for kind, bits in CLASSES if kind.fullmatch(string))
        spans = random_spans(string, bits)
        if spans and not allowed.fullmatch(string):
            for start, end in ((match.start() + a, match.start() + b) for a, b in spans):
                while following[0] <= start:
                    reach = max(reach, following[2])
                    following = next(known)
                if end > reach:  # else a known form covers it
                    more.append((start, len(FORMS), end, RANDOM))
    return [(kind, start, end) for start, _, end, kind in sorted(found + more)]


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Where each text of ``docs`` (doc_id, text; other columns are ignored) holds secrets.

    Returns one row per row: doc_id and secrets, an array of kind, start and end
    (characters, end exclusive), by start and then in the order of FORMS.  Kind
    ``entropy`` marks random strings outside the known forms, except those that
    fit one of the patterns ``allowed``.  Null and empty texts have none.  Rows that
    share a doc_id, or have none, are judged one by one.
    """
    patterns = "|".join(f"(?:{pattern})" for pattern in allowed) or r"(?!)"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        harmless = re.compile(patterns)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in (rows for whole in batches for rows in slices(whole, "text")):
            spans = [
                [{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(text or "", harmless)]
                for text in batch["text"].to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id long, secrets {_SPAN}")
