"""Personal data against plain patterns, and values that only context shows.

All addresses, numbers and names here are made up for the test.
"""

from __future__ import annotations

import random
import re

from made_up_rows import ODD, prose, table

from panelstats.llm.personal_data import find_personal_data, known_spans

PLAIN = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def plain_spans(text):
    """The patterns as one would write them first, each match then checked."""
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.findall("[0-9]", m[0])]
            doubled = [d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
            if (
                kind == 0
                or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                or kind == 2 and 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
                or kind == 3 and 9 <= len(digits) <= 15
            ):
                yield kind, *m.span()


def test_known_spans_equal_plain_patterns():
    rng = random.Random(8)
    parts = ["a", "B7", "@", ".", "-", "_", "%", "x@y.zz", "1", "25", "255", "4111 1111 1111 1111", "+", "+4", "(", " ", "é", "0" * 7]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert known_spans(text) == list(plain_spans(text)), text


def test_long_runs_are_read_once():
    run = 300_000
    for text in ("a" * run, "1" * run, "+1" + "(" * run, "a@" * run, "1." * run, "1.1.1." + "9" * run):
        known_spans(text)


def test_context_shows_unseen_identifiers(spark):
    def phone(k):
        return f"+49 {30000000 + 7919 * k}"

    docs = [(k, f"{prose(k, 30)} Reach me: {phone(k)} {prose(-k, 30)}") for k in range(1, 9)]
    # A number without a prefix, and one after two words that known numbers follow only rarely.
    docs += [(20, f"{prose(20, 30)} reach me: 555 01234. {prose(21, 9)}"), (21, "ba ko 2024 1999")]
    docs += [(30 + k, f"ba ko {phone(50 + k)} " + "ba ko ti " * 20) for k in range(5)]
    # The number of document 20 also stands in places of its own, which then lead on to the last document's.
    docs += [(40 + k, f"{prose(40 + k, 20)} ticket holder {phone(k + 1)}") for k in range(2)]
    docs += [(45, "ticket holder 555-01234"), (46, "ticket holder AB-77120")]
    rows = {r.doc_id: r.found for r in find_personal_data(table(spark, docs).repartition(3)).collect()}
    texts = dict(docs)
    context = {i: [texts[i][s.start : s.end] for s in found if s.kind == "context"] for i, found in rows.items()}
    assert {i: c for i, c in context.items() if c} == {20: ["555 01234"], 45: ["555-01234"], 46: ["AB-77120"]}
    for i, text in docs:
        known = [("email ip card phone".split()[k], a, b) for k, a, b in plain_spans(text)]
        assert [tuple(s) for s in rows[i] if s.kind != "context"] == known


def test_odd_tables(spark):
    found = find_personal_data(table(spark, [*ODD, (95, "x@y.zz"), (95, "x@y.zz")])).collect()
    assert sorted((str(r.doc_id), len(r.found)) for r in found) == sorted([(str(i), 0) for i, _ in ODD] + [("95", 1)] * 2)
    assert find_personal_data(table(spark, [])).count() == 0
    clash = table(spark, [(1, "x@y.zz", 5, "a")], "doc_id long, text string, row int, places string")
    assert [tuple(s) for s in find_personal_data(clash).first().found] == [("email", 0, 6)]
