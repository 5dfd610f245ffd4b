"""The filter audit against filters applied one after another."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from made_up_rows import ODD, prose, table

from panelstats.llm.filter_audit import audit_filters

LABELS = "doc_id long, quality int, toxic int"


def failed_filters(doc_id, text, earlier):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": any(text == (t or "") and i is not None and (doc_id is None or i < doc_id) for i, t in earlier),
    }
    return {name for name, failed in tests.items() if failed}


def plain_audit(docs, labels):
    """Every order replayed on all documents."""
    judged = [(part or "", failed_filters(i, text, [(j, t) for j, t, _ in docs]), labels.get(i, (0, 0))) for i, text, part in docs]
    rows, shapley = {}, Counter()
    for order in permutations("ABCDE"):
        for part in {p for p, _, _ in judged}:
            left = [(failed, label) for p, failed, label in judged if p == part]
            everything = list(left)
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[0]]
                left = [x for x in left if name not in x[0]]
                shapley[part, name] += len(gone)
                rows[part, "".join(order), step] = (
                    len(left),
                    len(gone),
                    sum(name in f for f, _ in everything) - len(gone),
                    sum(f == {name} for f, _ in everything),
                    sum(label[0] == 1 for _, label in gone),
                    sum(label[1] == 1 for _, label in gone),
                )
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_every_step_equals_a_replay(spark):
    texts = [prose(1, 120), "Short TEXT", prose(2, 150) + " #", prose(3, 30) * 5, "A B C " * 60, prose(1, 120), prose(4, 110) + " 100 %"]
    docs = [(i, t, ("de", "fr", None)[i % 3]) for i, t in enumerate(texts * 3)]
    docs += [(i, t, "odd") for i, t in ODD] + [(None, None, "")]
    labels = {i: (i % 2, i % 5 // 4) for i in range(0, 21, 2)}
    schema = "doc_id long, text string, lang string"
    marks = table(spark, [*[(i, *m) for i, m in labels.items()], (500, 1, 1), (1, None, None), (None, 0, 0)], LABELS)
    found = audit_filters(table(spark, docs, schema).repartition(4), marks).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == plain_audit(docs, labels)
    assert len(found) == 600 * len({p or "" for _, _, p in docs})


def test_odd_tables(spark):
    schema = "doc_id long, text string, lang string, part int, failed int, digest string, good int"
    clash = table(spark, [(1, "x", "en", 3, 3, "d", 1)], schema)
    assert audit_filters(clash, table(spark, [], LABELS)).filter("step = 5 and kept = 0 and good_lost = 0").count() == 120
    assert audit_filters(clash.limit(0), table(spark, [(1, 1, 1)], LABELS)).count() == 0
