"""Secrets in texts: fixed patterns, and values that are hard to guess.

Beside three token patterns, a value that stands where a credential would
(``pwd: ...``, ``AWS_SECRET_ACCESS_KEY=...``) counts as a secret if guessing it
is expensive.
The cost is that of the cheapest way to put the value together from common
words, dates, repeated characters, keyboard walks and brute force, found by
dynamic programming. ``password: password123`` is a placeholder;
``pwd: 7h$Kq9!vZx`` is not. The common words are a short list of those that
passwords are made of, and the most usual words of the texts themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from math import inf, log10

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelstats.llm.importance import kth_largest
from panelstats.llm.lineage import materialized

# Words that passwords are built from, the most usual first.
COMMON_WORDS = (
    "password passwort contrasena motdepasse admin user login welcome qwerty letmein dragon monkey master "
    "secret test example changeme default guest root love summer winter spring autumn monday friday hello "
    "shadow sunshine princess football baseball soccer superman batman trustno ninja money freedom "
    "whatever computer internet server database service token key pass word your my the here none null "
    "true false string value xxxx placeholder redacted hidden sample demo dummy public private access"
).split()

# How many words of the texts count as common. This bounds what every task holds.
LEARNED_WORDS = 20_000

KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "qwertzuiop", "yxcvbnm", "azertyuiop")

KINDS = ("assign", "access", "hex", "costly")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
# An identifier that holds a credential's word, and what stands between it and the
# value. The short words count only as parts of their own: dbPass, not compass.
CREDENTIAL = re.compile(
    r"""(?:(?i:passw(?:or)?d|passphrase|passcode|pwd|secret(?!ar|ion|iv)|token(?!i[sz])|api[_-]?key|credential)
    |(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z]))(?i:pass|login|auth)(?:(?![A-Za-z])|(?<=[a-z])(?=[A-Z])))
    [\w-]*+(?:["']?\]?[\x20\t]*(?:=>|:=|[:=])[\x20\t]*(?P<quote>["']?))?""",
    re.A | re.X,
)
# What follows: up to the closing quote, or without quotes up to a separator.
VALUE = re.compile(r"""(?<=")[^\s"]{6,}+(?=")|(?<=')[^\s']{6,}+(?=')|[^\s"'<>,;]{6,}""")
# A call or a lookup in a program, such as getpass.getpass() or os.environ["X"].
EXPRESSION = re.compile(r"""[A-Za-z_.]{3,}(?:\([\w.]*\)+;?(?![^\s"'<>,;])|[(\[](?=["']))""", re.A)
HINTS = ("pass", "pwd", "secret", "token", "api", "credential", "login", "auth")

DATE = re.compile(r"(?:(?:19|20)\d\d(?:[-/.]?\d\d){0,2}|\d\d?[-/.]\d\d?[-/.](?:19|20)?\d\d)")
CLASSES = ((re.compile(r"[a-z]"), 26), (re.compile(r"[A-Z]"), 26), (re.compile(r"[0-9]"), 10), (re.compile(r"[^A-Za-z0-9]"), 33))


def _walks() -> set[str]:
    """Every two neighbouring keys of a row, in both directions."""
    pairs = {row[i : i + 2] for row in KEYBOARD_ROWS for i in range(len(row) - 1)}
    return pairs | {p[::-1] for p in pairs}


WALKS = _walks()


def word_costs(words: Sequence[str]) -> dict[str, float]:
    """The cost of guessing each word of a list, the most usual first."""
    return {w: log10(i + 2) for i, w in enumerate(words)}


COMMON_COSTS = word_costs(COMMON_WORDS)


def usual_words(docs: DataFrame, text_col: str = "text", limit: int = LEARNED_WORDS) -> list[str]:
    """The words that most texts hold, the most usual first, ties in order: at
    most ``limit``, which is also all that reaches the driver. Words no more
    usual than the first one beyond the limit are left out with it.

    Words have 3 to 24 letters and stand between blanks, with a punctuation
    mark at most. What follows a colon or an equals sign isn't read, so that a
    password in many copies of a text doesn't pass for a usual word.
    """
    prose = F.regexp_replace(F.lower(text_col), r"[:=]\s*+\S++", " : ")
    found = F.regexp_extract_all(prose, F.lit(r"(?<!\S)(\p{L}{3,24})[.,;!?]?(?!\S)"), F.lit(1))
    words = materialized(docs.select(F.explode(F.array_distinct(found)).alias("word")).groupBy("word").count())
    if words.count() > limit:
        words = words.filter(F.col("count") > kth_largest(words.select("count"), limit + 1))
    return [r["word"] for r in sorted(words.collect(), key=lambda r: (-r["count"], r["word"]))]


def guess_cost(value: str, ranks: dict[str, float] = COMMON_COSTS, enough: float = inf) -> float:
    """The decimal logarithm of the guesses needed for ``value``, by its
    cheapest segmentation. Of a long value only as much is read as shows that
    the cost is ``enough`` or more; the result is then a lower bound."""
    longest = max(map(len, ranks), default=0)
    reach = max(longest, 10)
    folded = value.lower()
    single = log10(max(1, sum(n for kind, n in CLASSES if kind.search(value))))
    best = [0.0]
    repeat = walk = 0
    for end in range(1, len(value) + 1):
        best.append(best[-1] + single)
        for start in range(max(0, end - longest), end):
            cost = ranks.get(folded[start:end])
            if cost is not None:
                case = 0.0 if value[start:end] == folded[start:end] else log10(4)
                best[end] = min(best[end], best[start] + cost + case)
        if folded[end - 2 : end - 1] != folded[end - 1 : end]:
            repeat = end - 1
        if folded[max(0, end - 2) : end] not in WALKS:
            walk = end - 1
        for start in (repeat, walk):
            if end - start >= 3:
                best[end] = min(best[end], best[start] + single + log10(4 * (end - start)))
        for length in range(4, min(10, end) + 1):
            if DATE.fullmatch(value, end - length, end):
                best[end] = min(best[end], best[end - length] + log10(365 * 100 if length > 4 else 200))
        # Every segmentation of the whole value has a cut among the last places.
        if best[end] >= enough and min(repeat, walk) > end - reach and min(best[-reach:]) >= enough:
            return min(best[-reach:])
    return best[-1]


def find_secrets(text: str, least_cost: float, ranks: dict[str, float] = COMMON_COSTS) -> list[tuple[int, int, int]]:
    """``(start, kind index, end)`` of every secret, in order."""
    spans = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    folded = text.lower()
    if any(hint in folded for hint in HINTS):
        assigned = [m for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
        spans += [(m.start(), 0, m.end()) for m in assigned]
        known = {m.start(2): m.end(2) for m in assigned}
        done = 0
        for place in CREDENTIAL.finditer(text):
            if place["quote"] is None or place.end() < done:
                continue
            value = None if not place["quote"] and EXPRESSION.match(text, place.end()) else VALUE.match(text, place.end())
            if value and guess_cost(value[0], ranks, least_cost) >= least_cost:
                done = value.end()
                if known.get(value.start(), 0) < done:
                    spans.append((value.start(), 3, done))
    return sorted(spans)


def scan_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_cost: float = 10.0,
    words: Sequence[str] | None = None,
) -> DataFrame:
    """One row per row of ``docs`` with ``secrets``, an array of (kind, start,
    end) in code points, end exclusive, ordered by start and then kind.

    ``least_cost`` is the number of guesses, as a power of ten, from which a
    value in a credential's place is a secret. ``words`` are cheap to guess, the
    most usual first; by default they are learned from all texts. Texts are
    scanned whole; a null or empty text has no secrets. Repeated rows and null
    ids pass through.
    """
    learned = usual_words(docs, text_col) if words is None else words
    ranks = word_costs(learned) | COMMON_COSTS

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                [{"kind": KINDS[k], "start": i, "end": j} for i, k, j in find_secrets(t or "", least_cost, ranks)]
                for t in batch["text"]
            ]
            yield pd.DataFrame({"id": batch["id"], "secrets": found})

    kind = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInPandas(run, f"id {kind}, secrets array<struct<kind:string,start:long,end:long>>")
        .withColumnRenamed("id", id_col)
    )
