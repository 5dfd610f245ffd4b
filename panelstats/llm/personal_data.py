"""Personal data in texts: fixed patterns, and identifiers known by their context.

E-mail addresses, IP addresses, payment cards and phone numbers have a form of
their own. Customer numbers, passports or phone numbers without a prefix don't,
but they stand where known ones stand: after the same two words. So the known
ones are seeds. The words before them are patterns, and patterns and values
form a graph that is scored in turns: a pattern is as good as the share of its
occurrences that a trusted value follows, a value as good as the patterns it
follows. Values after trusted patterns are personal data too, and lend trust to
further patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstats.llm.hash_filter import hash_filter, may_match
from panelstats.llm.lineage import materialized
from panelstats.llm.words import WORDS_AND_MARKS, hashed_words, windows

KINDS = ("email", "ip", "card", "phone", "context")

# The run before the "@" is taken whole even where no address follows, so that
# long runs are read once. The same holds for the first number of an IP address.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Up to eight letters and a number, which marks may divide and blanks too.
IDENTIFIER = re.compile(r"(?<![A-Za-z0-9])[A-Za-z]{0,8}[-./#]?[0-9](?:[./_-]?[A-Za-z0-9]|\x20[0-9])*+")
NOT_DIGITS = re.compile(r"[^0-9]+")
LEAST_DIGITS = 4
# A pattern's two words are read from so many characters before the value.
REACH = 100

PLACES = "array<struct<start:long,end:long,kind:int,pattern:long,value:long>>"


def passes_luhn(digits: str) -> bool:
    """Whether a number's last digit checks the others, as on payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    parts = (p.lstrip("0") for p in text.split("."))
    return all(len(p) < 4 and int(p or 0) < 256 for p in parts)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind index, start, end)`` of all addresses, cards and phone numbers."""
    spans = []
    if "@" in text:
        spans += [(0, m.start(), m.end()) for m in EMAIL.finditer(text) if m[1]]
    spans += [(1, m.start(), m.end()) for m in IP.finditer(text) if m[1] and _is_ip(m[0])]
    for kind, pattern, least, most in ((2, CARD, 13, 19), (3, PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = NOT_DIGITS.sub("", m[0])
            if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                spans.append((kind, m.start(), m.end()))
    return spans


def identifier_spans(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Everything else that looks like an identifier and touches no known span."""
    taken = sorted((i, j) for _, i, j in known)
    found, k = [], 0
    for m in IDENTIFIER.finditer(text):
        while k < len(taken) and taken[k][1] <= m.start():
            k += 1
        if (k == len(taken) or taken[k][0] >= m.end()) and len(NOT_DIGITS.sub("", m[0])) >= LEAST_DIGITS:
            found.append(m.span())
    return found


def _value_hash(text: str) -> int:
    folded = "".join(filter(str.isalnum, text.lower())).encode()
    return int.from_bytes(blake2b(folded, digest_size=8).digest(), "little", signed=True)


def _pattern_hashes(before: list[str]) -> Iterator[int | None]:
    """The hash of the last two words or marks of each text, null if it has fewer."""
    for _, words, at in hashed_words(before, lower=True, kinds=WORDS_AND_MARKS):
        pairs = windows(words, 2).view(np.int64)
        for i, j in zip(at[:-1], at[1:], strict=True):
            yield int(pairs[j - 2]) if j - i >= 2 else None


def _find_places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows, before = [], []
        for text in batch["text"]:
            text = text or ""
            known = known_spans(text)
            spans = known + [(4, i, j) for i, j in identifier_spans(text, known)]
            rows.append([{"start": i, "end": j, "kind": k, "value": _value_hash(text[i:j])} for k, i, j in spans])
            before += [text[max(0, i - REACH) : i] for _, i, _ in spans]
        for place, pattern in zip((p for row in rows for p in row), _pattern_hashes(before), strict=True):
            place["pattern"] = pattern
        yield pd.DataFrame({"id": batch["id"], "row": batch["row"], "places": rows})


def _spread(name: str, copies: int) -> Column:
    """The part of a busy key's rows that a row belongs to."""
    return F.pmod(F.xxhash64(name), F.lit(copies)).cast("int")


def _joined(rows: DataFrame, scores: DataFrame, key: str, by: str, copies: int = 32) -> DataFrame:
    """``rows`` with the one row that ``scores`` has for their ``key``.

    Rows of a key are dealt into parts by their column ``by`` and the score is
    repeated in each, so that a very frequent key is spread over tasks.
    """
    repeated = scores.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    return rows.withColumn("_part", _spread(by, copies)).join(repeated, [key, "_part"]).drop("_part")


def pattern_counts(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often each of ``patterns`` (``pattern``) stands in the texts, as ``(pattern, total)``.

    Some other pairs of words are counted too; callers join on the patterns they want.
    """
    bitmap = hash_filter(patterns.select("pattern"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, words, at in hashed_words(batch["text"], lower=True, kinds=WORDS_AND_MARKS):
                pairs = windows(words, 2)
                # The pair of one text's last word and the next one's first is none.
                inside = np.ones(len(pairs) + 1, dtype=bool)
                inside[at[1:][(at[1:] > 0) & (at[1:] <= len(pairs))] - 1] = False
                pairs = pairs[inside[:-1]]
                wanted = pairs[may_match(bitmap.value, pairs)]
                pattern, n = np.unique(wanted.view(np.int64), return_counts=True)
                yield pd.DataFrame({"pattern": pattern, "n": n})

    return docs.select("text").mapInPandas(count, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("total"))


def trusted_patterns(docs: DataFrame, places: DataFrame, precision: float, support: int, rounds: int) -> DataFrame:
    """The patterns that personal data follow, as ``(pattern, trust)``.

    ``places`` has ``pattern``, ``value`` and ``kind`` of each possible value.
    A pattern needs ``support`` trusted values and must be followed by one in at
    least a share ``precision`` of its occurrences. A value is trusted from the same score on. What can't reach that even
    if every value were trusted is left out before any join.
    """
    edges = (
        places.filter("pattern is not null")
        .groupBy("pattern", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.min("kind").alias("kind"))
    )
    edges = materialized(edges)
    wide = materialized(
        edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("values"), F.sum("n").alias("followed")).filter(F.col("values") >= support)
    )
    possible = wide.join(pattern_counts(docs, wide.select("pattern")), "pattern").filter(
        F.col("followed") >= precision * F.col("total")
    )
    graph = materialized(_joined(edges, possible.select("pattern", "total"), "pattern", "value"))
    known = F.when(F.min("kind") < KINDS.index("context"), 1.0)
    values = materialized(graph.groupBy("value").agg(F.coalesce(known, F.lit(0.0)).alias("score")))
    trust = None
    for _ in range(rounds):
        share = F.sum(F.col("n") * F.col("score")) / F.first("total")
        trust = materialized(
            _joined(graph, values, "value", "pattern")
            .groupBy("pattern")
            .agg(share.alias("trust"), F.count_if(F.col("score") >= precision).alias("support"))
            .filter((F.col("trust") >= precision) & (F.col("support") >= support))
            .select("pattern", "trust")
        )
        # A value is doubtful only if each of its trusted patterns errs.
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-9)))))
        led_to = _joined(graph, trust, "pattern", "value").groupBy("value").agg((1 - doubt).alias("found"))
        values = materialized(
            values.join(led_to, "value", "left").select("value", F.greatest("score", F.coalesce("found", F.lit(0.0))).alias("score"))
        )
    return trust


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    precision: float = 0.6,
    support: int = 3,
    rounds: int = 3,
) -> DataFrame:
    """One row per row of ``docs`` with ``found``, an array of (kind, start, end)
    in code points, end exclusive, ordered by kind as in ``KINDS`` and then start.

    Kind ``context`` marks values that only their context gives away. Two words
    count as such a context if at least a share ``precision`` of their
    occurrences stand before personal data, of at least ``support`` different
    values; the graph is scored ``rounds`` times.

    Texts are read whole; null and empty ones hold nothing. Repeated rows and
    null ids are searched like any other. Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scanned = materialized(
        source.withColumn("row", F.monotonically_increasing_id()).mapInPandas(
            _find_places, f"id {kind}, row long, places {PLACES}"
        )
    )
    places = scanned.select("row", F.inline("places"))
    trusted = trusted_patterns(source, places, precision, support, rounds)
    discovered = (
        _joined(places.filter(F.col("kind") == KINDS.index("context")), trusted.select("pattern"), "pattern", "row")
        .groupBy("row")
        .agg(F.collect_list(F.struct("kind", "start", "end")).alias("more"))
    )
    fixed = F.transform(
        F.filter("places", lambda p: p.kind < KINDS.index("context")),
        lambda p: F.struct(p.kind.alias("kind"), p.start.alias("start"), p.end.alias("end")),
    )
    found = F.array_sort(F.concat(fixed, F.coalesce("more", F.array())))
    names = F.array(*map(F.lit, KINDS))
    return scanned.join(discovered, "row", "left").select(
        F.col("id").alias(id_col),
        F.transform(found, lambda p: F.struct(names[p.kind].alias("kind"), p.start.alias("start"), p.end.alias("end"))).alias("found"),
    )
