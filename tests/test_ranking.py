"""Ordered passes over groups that reach across many parts."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import groupby
from panelstats.operators.revisions import revision_log


def test_revisions_of_a_key_sent_again_and_again(spark):
    start = datetime(2025, 1, 1)
    totals = [7.0, 7.0, 8.0, 8.0, 7.0] + [7.0] * 200 + [9.0]
    lines = [("01001", "01001", "Total", 2024, start + timedelta(days=k), "f", k, t, False) for k, t in enumerate(totals)]
    lines += [("1002", "01002", "Total", 2024, start, "f", 900 + k, t, False) for k, t in enumerate((4.0, None, 4.0, 5.0))]
    schema = "code string, code5 string, sex string, period int, published_at timestamp, source_file string, line_no long, total double, is_subtotal boolean"
    log = revision_log(spark.createDataFrame(random.Random(0).sample(lines, len(lines)), schema)).collect()
    assert sorted((r.code5, r.revision_no, r.line_no, r.old_total or 0, r.new_total) for r in log) == [
        ("01001", 1, 0, 0, 7.0),
        ("01001", 2, 2, 7.0, 8.0),
        ("01001", 3, 4, 8.0, 7.0),
        ("01001", 4, 205, 7.0, 9.0),
        ("01002", 1, 900, 0, 4.0),
        ("01002", 2, 903, 4.0, 5.0),
    ]
