"""Find secrets in texts: known token forms, and credentials judged by how hard they are to guess.

Exact patterns give the certain spans. Where prose names a credential ("the password is ..."),
the value's guess cost decides: dynamic programming finds its cheapest split into words, dates,
repeats, keyboard walks and characters that must be tried out.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import WORDS

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A credential named in running text, with its value.
NAMED = re.compile(
    r"""(?<![A-Za-z0-9])(?:password|passwd|passphrase|passcode|pwd|credentials?|api.?key|secret|token)\b["']?\s{0,3}"""
    r"""(?:is|was|are|:|=|->)\s{0,3}["'`]?([^\s"'`<>]{6,})""", re.I | re.A)
HINT = "(?i)passw|passphr|passcode|pwd|credential|api.?key|secret|token|AKIA|[0-9a-f]{24}"

#: Frequent words in passwords, the most frequent first.
COMMON_WORDS = (
    "password love baby angel welcome admin login master hello monkey dragon sun shine princess "
    "letmein football baseball shadow michael jordan super man star wars hunter summer winter "
    "spring autumn secret flower cookie ginger pepper orange purple yellow silver golden blue red "
    "green black white house dog cat fish tiger lion soccer hockey computer internet test user guest "
    "root changeme default example sample token key pass word my the me you one two go"
).split()
RANKS = {w: i + 1 for i, w in enumerate(COMMON_WORDS)}
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
WALKS = "|".join((*KEY_ROWS, *(row[::-1] for row in KEY_ROWS)))
#: Years and dates; without separators, days and months have two digits.
DATE = re.compile(r"(?:19|20)\d\d(?:(?:0[1-9]|1[0-2])(?:0[1-9]|[12]\d|3[01])?|[-/.](?:0?[1-9]|1[0-2])(?:[-/.](?:0?[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:(?:0[1-9]|[12]\d|3[01])(?:0[1-9]|1[0-2])|(?:0?[1-9]|[12]\d|3[01])[-/.](?:0?[1-9]|1[0-2])[-/.])(?:(?:19|20)\d\d|\d\d)")
MAX_PART = 16
#: log10 of guesses from which a value counts as a secret: what six random digits take.
HARD = 6.0
#: Kinds of characters and how many there are of each; all others count as the last.
CHARACTERS = ((re.compile("[a-z]"), 26), (re.compile("[A-Z]"), 26), (re.compile("[0-9]"), 10), (re.compile("[^a-zA-Z0-9]"), 33))
LOOKALIKES = str.maketrans("013457@$", "oleastas")
ENDINGS = re.compile(r"(?:s|es|d|ed|r|er|ing|ly|ness|ful|less|able|y)$")


def _is_word(low: str) -> bool:
    """Whether ``low`` is in the word list, as it stands or with an ending."""
    if low in WORDS:
        return True
    stem = ENDINGS.sub("", low)
    return len(low) > 4 and len(stem) > 2 and (
        stem in WORDS or stem + "e" in WORDS or stem[-1] == stem[-2] and stem[:-1] in WORDS or stem[-1] == "i" and stem[:-1] + "y" in WORDS)


def _part_cost(part: str) -> float | None:
    """log10 of the guesses for one recognised part, or None if it must be tried out."""
    low = part.lower()
    if low in RANKS:
        return math.log10(RANKS[low] * (1 if part == low else 2) + 1)
    if len(part) >= 3 and len(set(part)) == 1:
        return math.log10(12 * len(part))
    if len(part) >= 3 and low in WALKS:
        return math.log10(40 * len(part))
    if len(part) >= 4 and DATE.fullmatch(part):
        return math.log10(365 * 60 if len(part) > 4 else 60)
    if len(part) >= 3 and low.isalpha() and _is_word(low):
        return 4.0 if part == low else 4.3  # about ten thousand, with their endings
    plain = low.translate(LOOKALIKES)
    if len(part) >= 4 and plain != low and plain in RANKS:
        return math.log10(RANKS[plain] * 20 + 1)
    return None


def guess_cost(value: str, enough: float = math.inf) -> float:
    """log10 of the guesses that the cheapest split of ``value`` takes, or a lower bound from ``enough`` on."""
    each = math.log10(sum(size for kind, size in CHARACTERS if kind.search(value)) or 1)
    best = [0.0] + [math.inf] * len(value)
    for end in range(1, len(value) + 1):
        if (least := min(best[max(0, end - MAX_PART):end])) >= enough:
            return least  # every split passes one of these ends
        best[end] = best[end - 1] + each  # one more character by brute force
        for start in range(max(0, end - MAX_PART), end - 1):
            cost = _part_cost(value[start:end])
            if cost is not None:
                best[end] = min(best[end], best[start] + cost + 0.3)
    return best[-1]


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """Certain spans by start, then kind as listed: assign, access, hex."""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, "hex", m.end()) for m in HEX.finditer(text)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def named_spans(text: str, exact: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Values of named credentials that are hard to guess and reach beyond every exact span."""
    out = []
    for m in NAMED.finditer(text):
        value = m[1].rstrip(".,;:!?)")
        start, end = m.start(1), m.start(1) + len(value)
        if guess_cost(value, HARD) >= HARD and not any(s <= start and end <= e for _, s, e in exact):
            out.append(("guess", start, end))
    return out


def _search(texts: pa.Array) -> pa.Array:
    texts = pc.fill_null(texts, "")
    hinted = pc.match_substring_regex(texts, HINT).to_pylist()
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    out = []
    for i, hint in enumerate(hinted):
        exact = exact_spans(text := texts[i].as_py()) if hint else []
        added = named_spans(text, exact) if hint else []
        named = lambda spans: [dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans]
        out.append({"exact": named(exact), "spans": named(sorted(exact + added, key=lambda s: s[1]))})
    return pa.array(out, pa.struct([("exact", pa.list_(span)), ("spans", pa.list_(span))]))


def find(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``exact`` and ``spans``, arrays of (kind, start, end) in code points, end exclusive.

    ``spans`` adds hard-to-guess credentials (kind ``guess``) to the exact spans, by start; one may
    overlap an exact span that ends too early. A
    NULL or empty text has none; input columns with these two names are replaced.
    """
    spans = "array<struct<kind:string,start:int,end:int>>"
    search = F.arrow_udf(_search, f"struct<exact:{spans},spans:{spans}>")
    return docs.withColumn("__found", search(F.col(text))).withColumns(
        {"exact": F.col("__found.exact"), "spans": F.col("__found.spans")}).drop("__found")
