"""Word hashes, quality measurements and learned words, against plain versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from made_up_rows import ODD, prose, table

from panelstats.llm import words
from panelstats.llm.quality_rules import rule_ledger
from panelstats.llm.secret_scan import find_secrets, scan_secrets, usual_words, word_costs


@pytest.mark.parametrize("options", [{}, {"lower": True, "kinds": words.WORDS_AND_MARKS}, {"beginning": 4}])
def test_long_texts_hash_like_short_ones(monkeypatch, options):
    rng = random.Random(8)
    texts = [prose(k, rng.randint(0, 60)).replace(" ", rng.choice([" ", "\n\n", ", É"])) for k in range(40)] + [None, "", "x" * 900, " " * 900]

    def by_text():
        found = {}
        for first, hashes, at in words.hashed_words(texts, **options):
            for k, (i, j) in enumerate(zip(at[:-1], at[1:], strict=True)):
                found[first + k] = hashes[..., i:j]
        return found

    whole = by_text()
    monkeypatch.setattr(words, "BLOCK_BYTES", 100)
    in_parts = by_text()
    assert sorted(whole) == sorted(in_parts) == list(range(len(texts)))
    assert all(np.array_equal(whole[k], in_parts[k]) for k in whole)


def test_measurements_equal_plain_counts(spark):
    rng = random.Random(9)
    parts = ["a", "b", "a b c d e", "a#", "<é>", "\n", "\n\n", " \t", "!", "b b", "word"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(150)]
    rows = {r.doc_id: r for r in rule_ledger(table(spark, list(enumerate(texts)))).collect()}
    for k, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
        repeated = {i + d for i, w in enumerate(windows) if windows.count(w) > 1 for d in range(5)}
        r = rows[k]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(found), sum(map(len, found)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
    assert rule_ledger(table(spark, ODD)).count() == len(ODD)


def test_usual_words_come_from_prose_only(spark):
    # All credentials here are made up for the test.
    texts = ["The lantern, disabled.", "the lantern pwd: hunterhunter", "THE pwd=hunterhunter x9x", "the über a1b2"]
    rows = list(enumerate(texts))
    assert usual_words(table(spark, rows)) == ["the", "lantern", "pwd", "disabled", "über"]
    assert usual_words(table(spark, rows), limit=3) == ["the", "lantern", "pwd"]
    assert usual_words(table(spark, rows), limit=2) == ["the"]
    assert usual_words(table(spark, [])) == []


def test_plain_words_and_expressions_are_no_secrets(spark):
    # All credentials here are made up for the test.
    known = "the service authentication disabled administrator unavailable"
    plain = [
        "auth: disabled",
        "login=administrator",
        "password = getpass.getpass()",
        'pwd = os.environ["X"]',
        "dbPass = config.get('db-entry-one')",
        "auth: unavailable",
    ]
    secret = ["pwd: 7hKq9vZxW2", "login: disabled7$Kq9!vZx", "auth: getpass(7$Kq9!vZx", "pwd='getpass.getpass()'"]
    rows = list(enumerate([known, *plain, *secret]))
    found = {r.doc_id for r in scan_secrets(table(spark, rows)).collect() if any(s.kind == "costly" for s in r.secrets)}
    assert found == set(range(len(plain) + 1, len(rows)))
    assert find_secrets("auth: disabled", 10.0, word_costs(["disabled"])) == []
