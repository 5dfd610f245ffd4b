"""Corpus operators on small made-up rows, against plain Python versions."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time
from zlib import crc32

import numpy as np
import pytest
from made_up_rows import ODD, prose, table
from pyspark.sql import functions as F
from panelstats.llm.importance import kth_largest, resample
from panelstats.llm.language_mixture import identify_languages, learn_languages
from panelstats.llm.line_windows import drop_repeated_lines
from panelstats.llm.near_duplicates import _may_be_similar, near_duplicates, rarest_shingles, set_parity
from panelstats.llm.packing import pack_documents, read_ranks
from panelstats.llm.page_text import extract_main_text, main_text
from panelstats.llm.quality_rules import passes, rule_ablations, rule_ledger
from panelstats.llm.secret_scan import find_secrets, guess_cost, scan_secrets
from panelstats.llm.web_archive import read_archive, write_archive
from panelstats.llm.words import hashed_words
from panelstats.session import new_output_dir

def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def linked_groups(texts) -> dict[int, int]:
    """The smallest index that each text reaches over links, from all pairs."""
    sets = [shingles(t) for t in texts]
    near = [
        (i, j)
        for i, a in enumerate(sets)
        for j, b in enumerate(sets[:i])
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    component, before = {i: i for i in range(len(texts))}, None
    while component != before:
        before = dict(component)
        for i, j in near:
            component[i] = component[j] = min(component[i], component[j])
    return component


def test_near_duplicates_equal_brute_force(spark):
    base = [prose(i, 60) for i in range(6)]
    edited = [b.replace(b.split()[30], "changed", 1) for b in base[:3]]
    texts = [*base, *edited, base[0].upper(), "one two", "ONE two", "", None]
    component = linked_groups(texts)
    found = {r.doc_id: r for r in near_duplicates(table(spark, list(enumerate(texts)))).collect()}
    assert {i: r.component_id for i, r in found.items()} == component
    assert all(r.n_shingles == len(shingles(texts[i])) and r.kept == (component[i] == i) for i, r in found.items())
    assert near_duplicates(table(spark, ODD)).count() == len(ODD)
    assert near_duplicates(table(spark, [])).count() == 0


def test_near_duplicates_in_a_family_around_the_threshold(spark):
    """Copies with one to eight changed words: many pairs lie just above or below 75 %."""
    rng, source = random.Random(5), prose(50, 120).split()
    texts = []
    for n in range(80):
        words = list(source)
        for at in rng.sample(range(len(words)), 1 + n % 8):
            words[at] = f"new{n}"
        texts.append(" ".join(words))
    component = linked_groups(texts)
    assert 1 < len(set(component.values())) < len(texts)
    found = {r.doc_id: r.component_id for r in near_duplicates(table(spark, list(enumerate(texts)))).collect()}
    assert found == component


def test_near_duplicates_among_pages_of_one_template(spark):
    """Made-up pages that share about 60 % of their shingles, a few of them copied with small changes."""
    template = prose(60, 90)
    texts = [f"{template} {prose(1000 + n, 30)}" for n in range(160)]
    for n in range(0, 60, 3):
        words = texts[n].split()
        words[100 + n % 20] = "changed"
        texts.append(" ".join(words))
    component = linked_groups(texts)
    assert len(set(component.values())) == 160
    found = {r.doc_id: r.component_id for r in near_duplicates(table(spark, list(enumerate(texts)))).collect()}
    assert found == component


def test_templates_do_not_make_texts_meet(spark):
    """Four times the pages of a template share about four times the rarest shingles, not sixteen."""

    def meetings(n):
        pages = [(k, k, f"{prose(60, 90)} {prose(1000 + k, 40)}") for k in range(n)]
        keys = rarest_shingles(table(spark, pages, "id long, component long, text string"), 5, 75)
        return sum(r["count"] * (r["count"] - 1) // 2 for r in keys.groupBy("key").count().collect())

    assert meetings(400) <= 400


def test_java_compiles_the_comparison_of_bitmaps(spark):
    """Java only interprets methods of more than 8,000 bytes."""
    bits = "struct<sketch: array<long>, parity: array<long>, n_shingles: long>"
    rows = table(spark, [(1, k, ([k] * 8, [k] * 16, 9)) for k in range(9)], f"key long, id long, bits {bits}")
    others = rows.select("key", F.col("id").alias("other"), F.col("bits").alias("right"))
    pairs = rows.withColumnRenamed("bits", "left").join(others.hint("merge"), "key").filter("id < other")
    plan = pairs.filter(_may_be_similar("left", "right", 75))._jdf.queryExecution().sparkPlan()
    code = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenStringSeq(
        spark._jvm.org.apache.spark.sql.execution.QueryExecution.prepareExecutedPlan(spark._jsparkSession, plan)
    )
    assert max(code.apply(k)._3().maxMethodCodeSize() for k in range(code.size())) <= 8000


def test_parity_of_sets_never_exceeds_their_difference():
    rng = np.random.default_rng(3)
    for size in (1, 40, 900, 20_000):
        a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        b = np.unique(np.append(a[: size // 2], rng.integers(0, 1 << 63, size // 3, dtype=np.uint64)))
        assert np.bitwise_count((set_parity(a) ^ set_parity(b)).view(np.uint64)).sum() <= len(np.setxor1d(a, b))


def test_later_copies_of_three_lines_go(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\ny"), (3, "a\nb"), (4, "a\nb\nc"), (5, None), (6, "\n\n\n"), (7, "\n\n\n")]
    kept = {r.doc_id: r.text for r in drop_repeated_lines(table(spark, rows)).collect()}
    assert kept == {1: "a\nb\nc\nd", 2: "x\ny", 3: "a\nb", 4: "", 5: None, 6: "\n\n\n", 7: "\n\n\n"}
    assert 4 not in [r.doc_id for r in drop_repeated_lines(table(spark, rows), drop_emptied=True).collect()]
    clash = table(spark, [(1, "a", 5)], "doc_id long, text string, covered long")
    assert drop_repeated_lines(clash).collect() == clash.collect()


def test_packing_holds_every_token_once(spark):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    texts = [prose(i, 40 * i) for i in range(40)] + ["two  blanks", " a\n\n b ", "<|endoftext|>", "  x"]
    docs = table(spark, [*enumerate(texts), *[(i, t) for i, t in ODD if i and i != 94]])
    pieces = pack_documents(docs, read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))).toPandas()
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for doc_id, text in ((r.doc_id, r.text) for r in docs.collect()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        at = 0
        for p in pieces[pieces.doc_id == doc_id].sort_values("start").itertuples():
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        assert sequence.length.sum() in [1 << k for k in range(11)]


def test_importance_keeps_the_target(spark):
    rows = [(i, prose(i, 80)) for i in range(300)] + [(i, prose(i, 80).replace(" ", "### ")) for i in range(300, 400)]
    labels = table(spark, [(i, int(i < 300), 0) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in resample(table(spark, rows), labels).collect()}
    assert sum(kept[i] for i in range(300)) > 290
    assert sum(kept[i] for i in range(300, 400)) < 10
    assert resample(table(spark, rows), labels, sample_size=50).filter("kept").count() == 50
    assert resample(table(spark, ODD), labels.limit(0)).count() == len(ODD)


def test_importance_adds_up_the_forms_of_a_word(spark):
    """Every form of the made-up stem is rare; only their common beginning tells."""
    rows = [(i, prose(i, 80)) for i in range(300)]
    rows += [(i, prose(i, 72) + "".join(f" zörb{w}" for w in prose(-i, 8).split())) for i in range(300, 360)]
    labels = table(spark, [(i, 1, int(i >= 300)) for i in range(0, 360, 2)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in resample(table(spark, rows), labels).collect()}
    assert sum(kept[i] for i in range(300)) > 290
    assert sum(kept[i] for i in range(300, 360)) < 6


def test_kth_largest(spark):
    values = [5, 5, 1 << 40, (1 << 48) - 1, 0, 70_000]
    keys = table(spark, [(v,) for v in values], "key long")
    assert [kth_largest(keys, k + 1) for k in range(len(values))] == sorted(values, reverse=True)


def test_languages_of_held_out_text(spark):
    words = {"xx": "zag zeg zog zug".split(), "yy": "mal mel mol mul".split()}
    rows = [(" ".join(random.Random(i).choices(words[k], k=50)), k) for k in words for i in range(20)]
    names, model = learn_languages(table(spark, [*rows, (None, "xx"), ("zag", None)], "text string, lang string"))
    docs = table(spark, [(1, "Zug zog zeg."), (2, "mul mol"), (3, None), (4, "12 !"), (5, "zag zeg zug " * 30 + "mal mol mel " * 20)])
    found = {r.doc_id: r for r in identify_languages(docs, names, model).collect()}
    assert [found[i].lang_pred for i in range(1, 6)] == ["xx", "yy", "und", "und", "xx"]
    assert {x.lang for x in found[5].languages} == {"xx", "yy"}


def test_archives_return_what_was_written(spark):
    pages = [(1, "http://a/é", "<p>é</p>"), (2, "http://b", "<p>é</p>"), (3, None, None), (4, "http://c", "x\r\n\r\ny"), (5, "u", "")]
    folder = new_output_dir(spark, "archive_test")
    index = write_archive(table(spark, pages, "page_id long, url string, html string"), folder)
    read = {r.key: r for r in read_archive(index, folder).collect()}
    assert {k: r.refers_to for k, r in read.items()} == {1: None, 2: 1, 3: None, 4: None, 5: 3}
    for key, _, html in pages:
        data = (html or "").encode()
        assert read[key].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert read[key].payload_bytes == len(data)
        assert read[key].payload == (None if read[key].refers_to else html or "")
    assert read_archive(index.filter("key = 4"), folder).count() == 1


def test_main_text_leaves_out_what_is_around_it(spark):
    article = "<h1>Title</h1><p>A long first paragraph, with commas &amp; more.<br>Next.</p><p>Second  paragraph; also <b>long</b>.</p>"
    html = f"<html><head><title>t</title></head><body><nav><ul><li>Home</ul></nav><article>{article}<div class='comments'>Me too</div></article><footer>f</footer>"
    rows = [(1, "u", html), (2, "u", None), (3, "u", "")]
    text = {r.page_id: r.text for r in extract_main_text(table(spark, rows, "page_id long, url string, html string")).collect()}
    assert text[1] == "Title\nA long first paragraph, with commas & more. Next.\nSecond paragraph; also long."
    assert text[2] == text[3] == ""


PARAGRAPHS = "".join(f"<p>{prose(i, 40)}, {prose(i + 9, 40)}.</p>" for i in range(3))


def test_names_and_forms_around_an_article_do_not_hide_it():
    expected = main_text(f"<body><article>{PARAGRAPHS}</article>")
    assert expected.count("\n") == 2
    around = ["div class='has-sidebar'", "div class='content-with-sidebar'", "div id=no-comments", "div class=sidebar", "form"]
    for start in around:
        end = start.split()[0]
        for inner in (f"<article>{PARAGRAPHS}</article>", f"<div>{PARAGRAPHS}</div>"):
            assert main_text(f"<body><{start}>{inner}<div class='comments-area'>Me too.</div></{end}>") == expected, start
    comments = f"<div class=comments><article><p>{prose(5, 60)}.</p></article></div><form><p>Your name.</p></form>"
    assert main_text(f"<body><main>{PARAGRAPHS}{comments}</main>") == expected


def test_stray_quotes_links_notices_and_formulas():
    article = f"<h1>Title</h1>{PARAGRAPHS}"
    expected = main_text(f"<body><main>{article}</main>")
    stories = "<h3>More stories</h3><ul>" + "".join(f"<li><a href=/{n}>{prose(n, 7)}.</a>" for n in range(4)) + "</ul>"
    notices = "".join(f"<div class='{c}'>{prose(3, 9)}.</div>" for c in ("wp-cookie-banner", "author-comments", "social-media-share", "reader-responses"))
    for more in (stories, notices):
        assert main_text(f"<body><main>{article}{more}</main>") == expected
    assert main_text(f'<body><main>{article}<p style=width:5">It\'s "quoted" and left, quickly.</p></main>').endswith('It\'s "quoted" and left, quickly.')
    formula = "<math><mrow><mi>a</mi><mo>=</mo><mn>2</mn></mrow><annotation>a=2</annotation></math>"
    assert main_text(f"<body><main>{article}<p>Here {formula} holds.</p></main>").endswith("\nHere a=2 holds.")


def test_deep_nesting_takes_little_time():
    start = time.process_time()
    text = main_text("<div>word, " * 30_000)
    assert text.count("word,") == 30_000 and time.process_time() - start < 20


def test_headings_and_leads_beside_the_paragraphs_stay():
    menu = "<div><ul><li>Home<li>About us</ul></div>"
    entry = f"<h1>Title</h1><div class=lead>A short lead.</div><div class=entry>{PARAGRAPHS}</div><div><h2>Notes</h2><p>Short.</p></div>"
    lines = main_text(f"<body>{menu}<div>{entry}</div>").split("\n")
    assert (lines[:2], len(lines), lines[-2:]) == (["Title", "A short lead."], 7, ["Notes", "Short."])


def test_rules_and_ablation(spark):
    rows = [(1, prose(1, 30)), (2, "too short"), (3, "a b c d e " * 5), (4, None), (5, "### " * 3 + prose(2, 9))]
    ledger = rule_ledger(table(spark, rows))
    found = {r.doc_id: r for r in ledger.withColumn("kept", passes("v2")).collect()}
    assert [found[i].kept for i in range(1, 6)] == [True, False, False, False, False]
    assert (found[3].n_words, found[3].n_repeat_words, found[4].n_words, found[5].n_symbols) == (25, 25, 0, 9)
    removed = {(r.policy, r.rule): (r.n_failed, r.n_only_this) for r in rule_ablations(ledger).collect()}
    assert len(removed) == 9 and removed["v1", "few_words"] == (2, 2) and removed["v1", "repeated_words"] == (1, 1)
    assert removed["v2", "few_words"] == (2, 2) and removed["v2", "symbols"] == (1, 1)
    # The repeated words are also too short.
    assert removed["v2", "repeated_words"] == (1, 0)
    assert rule_ablations(rule_ledger(table(spark, []))).count() == 0


def test_secrets(spark):
    # All credentials here are made up for the test.
    text = 'é token = "abcdefgh12" and pwd: 7hKq9vZxW2 then password: password123 AKIA' + "Z" * 12 + " " + "0f" * 16
    (row,) = scan_secrets(table(spark, [(1, text)])).collect()
    assert [(s.kind, text[s.start : s.end].split(" ")[0]) for s in row.secrets] == [
        ("assign", "token"), ("costly", "7hKq9vZxW2"), ("assign", "password:"), ("access", "AKIA" + "Z" * 12), ("hex", "0f" * 16)
    ]
    assert guess_cost("qwerty1999") < guess_cost("7hKq9vZxW2")
    assert scan_secrets(table(spark, ODD)).filter("size(secrets) > 0").count() == 0


def test_secrets_are_found_to_their_end():
    # All credentials here are made up for the test.
    token = "".join(random.Random(4).choices("abcdefghijkmnpqrstuvwxyz23456789", k=400))
    for text, value in (
        ("password: Summer2024!x9$Kq now", "Summer2024!x9$Kq"),
        (f"auth: {token} now", token),
        ('pwd = "7h,Kq;9!vZx"', "7h,Kq;9!vZx"),
        ('login: password="7h$Kq9!vZx"', "7h$Kq9!vZx"),
    ):
        assert value in [text[i:j] for i, kind, j in find_secrets(text, 10.0) if kind == 3]
    assert find_secrets("pwd: " + "z" * 5000, 10.0) == []


def test_guess_cost_stops_only_where_the_whole_costs_enough():
    rng = random.Random(6)
    parts = ["password", "1999", "aaaa", "qwerty", "x", "7", "$", "summer", "K"]
    for _ in range(500):
        value = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        assert (guess_cost(value, enough=10.0) >= 10.0) == (guess_cost(value) >= 10.0)


def test_credential_words_count_anywhere_in_an_identifier():
    # All credentials here are made up for the test.
    value = "7h$Kq9!vZx"
    names = "dbPassword SECRET_KEY AWS_SECRET_ACCESS_KEY PGPASSWORD dbPass smtp_login authHeader api-key-2 secretkey".split()
    for name in names:
        for text in (f'{name}: "{value}"', f"{name}={value}", f"env['{name}'] = '{value}'"):
            assert [text[i:j] for i, kind, j in find_secrets(text, 10.0) if kind == 3] == [value], text
    for name in ("compass", "author", "secretary", "tokenizer"):
        assert find_secrets(f"{name}: {value}", 10.0) == []
