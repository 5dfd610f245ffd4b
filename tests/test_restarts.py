"""Stops and restarts: the upsert stream and the incremental ingest reach the
same end state as one batch run, however the input is split, when a file is
loaded twice, and when a run is repeated."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from panelstats.plans import ingest
from panelstats.plans.reference_sql import INGESTED_LINES_SQL, MERGE_REGISTER_REVISIONS_SQL
from panelstats.sources import tables
from panelstats.streaming import register as streams

from table_checks import assert_same_rows, data_dir, duck_over


ARRIVING = pa.schema(
    [("batch_id", pa.int64()), ("source_file", pa.string()), ("line_no", pa.int64())]
    + [(name, pa.string()) for name in ("municipios", "sexo", "periodo", "total")]
)


def test_stream_restart_matches_batch_merge(spark):
    base = data_dir("sf0.001")
    table = pq.read_table(os.path.join(base, "register_lines.parquet"))
    arriving = tempfile.mkdtemp(prefix="arriving-")
    step = -(-table.num_rows // 3)
    chunks = [table.slice(i * step, step) for i in range(3)]
    state = tempfile.mkdtemp(prefix="upsert-state-")
    deliveries = tables.deliveries(spark, base)

    # First run sees two files, one per trigger, then stops.
    for i in range(2):
        pq.write_table(chunks[i], os.path.join(arriving, f"part-{i}.parquet"))
    streams.register_upsert_stream(spark, arriving, deliveries, state, max_files_per_trigger=1).awaitTermination()

    # The restart sees the last file and a second copy of the first one.
    pq.write_table(chunks[2], os.path.join(arriving, "part-2.parquet"))
    pq.write_table(chunks[0], os.path.join(arriving, "part-0-again.parquet"))
    streams.register_upsert_stream(spark, arriving, deliveries, state).awaitTermination()

    # A restart with nothing new changes nothing.
    streams.register_upsert_stream(spark, arriving, deliveries, state).awaitTermination()
    assert_same_rows(streams.current_figures(spark, state), duck_over(base), MERGE_REGISTER_REVISIONS_SQL)


def test_a_micro_batch_writes_and_counts_only_its_own_lines(spark):
    """Days are those of UTC, whatever the session's time zone."""
    folder, state = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="feed-state-")
    late_evening = datetime(2025, 3, 1, 23, 30, tzinfo=timezone.utc)
    files = [(b, f"f{b}", "feed", None, late_evening + timedelta(hours=b), late_evening + timedelta(hours=b + 30 * (b == 1)), 5) for b in (0, 1)]
    schema = "batch_id long, source_file string, kind string, province_code string, published_at timestamp, received_at timestamp, declared_lines long"
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        deliveries = spark.createDataFrame(files, schema)
        for part, lines in enumerate(([(0, 2), (0, 3), (1, 2)], [(0, 3), (1, 2), (1, 3)], [(0, 2)])):
            rows = [{"batch_id": b, "source_file": f"f{b}", "line_no": n, "municipios": None, "sexo": None, "periodo": None, "total": None} for b, n in lines]
            pq.write_table(pa.Table.from_pylist(rows, ARRIVING), os.path.join(folder, f"part-{part}.parquet"))
            streams.feed_volume_stream(spark, folder, deliveries, state).awaitTermination()
        found = {str(r.day): tuple(r)[1:] for r in streams.feed_daily_volume(spark, deliveries, state).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == {"2025-03-01": (1, 5, 2, 0), "2025-03-02": (1, 5, 2, 2)}
    written = spark.read.parquet(os.path.join(state, "counts")).collect()
    assert sorted((r.epoch, str(r.day), r.lines) for r in written) == [(0, "2025-03-01", 2), (0, "2025-03-02", 1), (1, "2025-03-02", 1)]


def test_ingest_reruns_load_each_batch_once(spark):
    base = data_dir("odd")
    lines = tables.register_lines(spark, base)
    deliveries = tables.deliveries(spark, base)
    target = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "register")
    early = [r["batch_id"] for r in deliveries.orderBy("received_at", "batch_id").select("batch_id").collect()]
    first = early[: len(early) // 2]

    ingest.ingest_register_lines(spark, lines.filter(lines.batch_id.isin(first)), deliveries, target)
    ingest.ingest_register_lines(spark, lines, deliveries, target)
    again = ingest.ingest_register_lines(spark, lines, deliveries, target)
    assert again.batches == 0
    assert_same_rows(ingest.ingested_lines(spark, target), duck_over(base), INGESTED_LINES_SQL)


def test_ingest_completes_batches_that_grow_or_get_their_delivery_late(spark):
    def lines(*rows):
        schema = "batch_id long, source_file string, line_no long, municipios string, sexo string, periodo string, total string"
        return spark.createDataFrame([(b, f"f{b}.csv", n, "01002 Alfa", "Total", "2019", t) for b, n, t in rows], schema)

    def delivered(*batches):
        schema = "batch_id long, source_file string, kind string, province_code string, published_at timestamp"
        return spark.createDataFrame([(b, f"f{b}.csv", "export", "1", datetime(2025, 1, 1)) for b in batches], schema)

    target = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "register")
    first = lines((1, 2, "5"), (2, 2, "7"))
    ingest.ingest_register_lines(spark, first, delivered(1), target)
    assert [r.reason for r in ingest.quarantined_lines(spark, target).collect()] == ["no_delivery"]
    whole = lines((1, 2, "5"), (1, 3, ".."), (2, 2, "7"))
    assert ingest.ingest_register_lines(spark, whole, delivered(1, 2), target).batches == 2
    loaded = {(r.batch_id, r.line_no): r.total for r in ingest.ingested_lines(spark, target).collect()}
    assert loaded == {(1, 2): 5.0, (1, 3): None, (2, 2): 7.0}
    assert [r.reason for r in ingest.quarantined_lines(spark, target).collect()] == ["bad_total"]
    assert ingest.ingest_register_lines(spark, whole, delivered(1, 2), target).batches == 0
