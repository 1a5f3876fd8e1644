"""Streaming and incremental refresh: after stops, restarts and replays
the tables equal one batch run over every row seen."""

import datetime as dt

from pyspark.sql import functions as F

from qcspark.operators.classify import approved_limit_classification
from qcspark.operators.limits import usable_approved_limits
from qcspark.operators.validation import accepted_results, sample_versions
from qcspark.plans import publish
from qcspark.sources import storage
from qcspark.sources.tables import ASSAY_RESULTS_SCHEMA
from qcspark.streaming.results_stream import ResultStream, quarantined, run_stream
from tests.fixtures import fixture_rows


def _delivery(rows):
    """Fixture rows spread over four source files, with a late exact
    repeat and a late conflicting re-send of one sample."""
    out = []
    for i, r in enumerate(rows):
        f = i % 4
        out.append(r[:11] + (f"file{f}.csv", dt.datetime(2025, 2, 1 + f)))
    late_copy = out[0][:11] + ("file3.csv", dt.datetime(2025, 2, 4))
    conflict = out[4][:5] + (99.9,) + out[4][6:11] + ("file3.csv", dt.datetime(2025, 2, 4))
    return out + [late_copy, conflict]


APPROVED = [
    (1, "P1", 1, 100.0, 98.0, 102.0, dt.datetime(2024, 1, 1), "QA"),
    (2, "P1", 2, 100.0, 98.5, 101.5, dt.datetime(2024, 6, 1), "QA"),
    (3, "P2", 1, 50.0, 49.5, 50.5, dt.datetime(2024, 1, 1), "QA"),
    (4, "P2", 1, 50.0, 49.0, 51.0, dt.datetime(2024, 1, 2), "QA"),
]


def _approved(spark):
    return spark.createDataFrame(
        APPROVED,
        "limit_id bigint, product string, limit_version int, center_pct double, control_lower_pct double, "
        "control_upper_pct double, approved_at timestamp_ntz, approved_by string",
    )


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stream_restart_equals_batch(spark, tmp_path):
    rows = _delivery(fixture_rows())
    source = tmp_path / "incoming"
    state = str(tmp_path / "state")
    by_file = {}
    for r in rows:
        by_file.setdefault(r[11], []).append(r)
    usable = usable_approved_limits(_approved(spark))
    for f in ("file0.csv", "file1.csv"):
        spark.createDataFrame(by_file[f], ASSAY_RESULTS_SCHEMA).coalesce(1).write.parquet(str(source / f))
    first = run_stream(spark, str(source / "*"), usable, state, max_files_per_trigger=1, compact_every=2)
    assert first.read(spark, "classified").count() > 0
    for f in ("file2.csv", "file3.csv"):
        spark.createDataFrame(by_file[f], ASSAY_RESULTS_SCHEMA).coalesce(1).write.parquet(str(source / f))
    handler = run_stream(spark, str(source / "*"), usable, state, max_files_per_trigger=1, compact_every=2)
    before = _rows(handler.read(spark, "classified"))
    # A replayed micro-batch that was logged already changes nothing.
    replay = sample_versions(spark.createDataFrame(rows[:3], ASSAY_RESULTS_SCHEMA)).drop("conflict")
    handler(replay.withColumn("row_count", F.lit(99).cast("long")), 0)
    assert _rows(handler.read(spark, "classified")) == before

    delivered = spark.createDataFrame(rows, ASSAY_RESULTS_SCHEMA)
    expected = approved_limit_classification(accepted_results(delivered), usable)
    assert before == _rows(expected)
    conflicted = rows[4][0]
    assert conflicted not in {r[0] for r in before}
    counts = handler.read(spark, "status_counts")
    expected_counts = expected.groupBy("product", "qc_status").agg(F.count(F.lit(1)).alias("result_count"))
    assert _rows(counts) == _rows(expected_counts)
    batches = handler.read(spark, "batch_status").where("batch_id = 'B2'").first()
    assert batches["result_count"] == 2
    rejected = {(r["sample_id"], r["reason"]): r["row_count"] for r in quarantined(handler, spark).collect()}
    assert rejected == {(conflicted, "key_conflict"): 2}


def test_incremental_refresh_after_a_stop_equals_full_run(spark, tmp_path):
    rows = _delivery(fixture_rows())
    delivered = spark.createDataFrame(rows, ASSAY_RESULTS_SCHEMA)
    state = str(tmp_path / "refresh")
    taken, _ = publish.incremental_refresh(delivered, state, max_files=1)
    assert taken == 1
    # A refresh that stopped before logging leaves folders that must be ignored.
    stray = "19990101T000000000000-deadbeef"
    delivered.select("source_file").distinct().write.parquet(f"{state}/files/2-{stray}")
    delivered.write.parquet(f"{state}/rows/2-{stray}")
    seen = 1
    while True:
        taken, summary = publish.incremental_refresh(delivered, state, max_files=2)
        if taken == 0:
            break
        seen += taken
    assert seen == 4
    full = str(tmp_path / "full")
    publish.run_analysis(delivered, full)
    for name in ("raw_results", "analysed_results", "batch_summary", "product_control_limits", "quarantined_results"):
        a = storage.read_published(spark, f"{state}/published", name)
        b = storage.read_published(spark, full, name)
        assert _rows(a) == _rows(b.select(*a.columns)), name
    assert _rows(summary) == _rows(publish.run_summary_of(spark, full))


def test_a_file_that_is_loaded_in_two_parts(spark, tmp_path):
    rows = _delivery(fixture_rows())
    rows = [r[:12] + (r[12] + dt.timedelta(days=k % 2),) for k, r in enumerate(rows)]
    delivered = spark.createDataFrame(rows, ASSAY_RESULTS_SCHEMA)
    state, full = str(tmp_path / "refresh"), str(tmp_path / "full")
    first_day = delivered.groupBy("source_file").agg(F.min("loaded_at").alias("loaded_at"))
    publish.incremental_refresh(delivered.join(first_day, ["source_file", "loaded_at"]).select(*delivered.columns), state)
    taken, summary = publish.incremental_refresh(delivered, state)
    publish.run_analysis(delivered, full)
    assert taken > 0 and _rows(summary) == _rows(publish.run_summary_of(spark, full))
    counts = storage.read_published(spark, full, "record_reconciliation").first()
    assert counts.delivered_rows == len(rows) == counts.quarantined_rows + counts.repeated_rows + counts.analysed_rows
    assert _rows(storage.read_published(spark, f"{state}/published", "record_reconciliation")) == [tuple(counts)]


def test_every_refresh_equals_a_full_run(spark, tmp_path):
    """Later deliveries take away a product's extreme value, bring values that
    are summed in floating point, remove a product's whole baseline, and repeat
    rejected and conflicting samples."""
    rows = [r[:11] + ("a.csv", dt.datetime(2025, 2, 1)) for r in fixture_rows()]
    product = lambda p: [r for r in rows if r[2] == p]
    in_spec = [r for r in product("P1") if r[6] <= r[5] <= r[7]]
    again = lambda r, value, day: r[:5] + (value,) + r[6:11] + (f"{day}.csv", dt.datetime(2025, 2, day))
    lone = ("L1", "L-1", "P8") + rows[0][3:]
    lowest, highest = min(in_spec, key=lambda r: r[5]), max(in_spec, key=lambda r: r[5])
    fresh = ("N1",) + again(in_spec[0], 100.125, 2)[1:]
    inexact = ("N2",) + again(product("P2")[0], 50.12345, 2)[1:]
    days = [
        [*rows, lone, (None,) + rows[3][1:]],
        [again(lowest, 99.5, 2), again(highest, highest[5], 2), again(lone, 1.0, 2), fresh, inexact],
        [again(lowest, 99.5, 3), again(inexact, 101.0, 3), again(highest, 98.0, 3), (None,) + again(rows[3], 99.0, 3)[1:]],
    ]
    state, seen = str(tmp_path / "refresh"), []
    for day, new in enumerate(days):
        seen += new
        delivered = spark.createDataFrame(seen, ASSAY_RESULTS_SCHEMA)
        taken, _ = publish.incremental_refresh(delivered, state)
        assert taken > 0
        if day == 0:
            continue
        full = str(tmp_path / f"full{day}")
        publish.run_analysis(delivered, full, with_exports=False)
        for name in ("raw_results", "analysed_results", "batch_summary", "product_control_limits", "quarantined_results",
                     "control_chart_points", "record_reconciliation"):
            a, b = storage.read_published(spark, f"{state}/published", name), storage.read_published(spark, full, name)
            assert _rows(a) == _rows(b.select(*a.columns)), (day, name)


def test_reconciliation_of_rows_that_lack_something(spark, tmp_path):
    rows = fixture_rows()
    rows[0] = rows[0][:2] + (None,) + rows[0][3:]
    rows[1] = rows[1][:1] + (None,) + rows[1][2:]
    rows[2] = rows[2][:2] + ("P9",) + rows[2][3:5] + (500.0,) + rows[2][6:]
    rows += [rows[5], rows[5], (None,) + rows[6][1:]]
    publish.run_analysis(spark.createDataFrame(rows, ASSAY_RESULTS_SCHEMA), str(tmp_path / "a"))
    publish.run_analysis(spark.createDataFrame([], ASSAY_RESULTS_SCHEMA), str(tmp_path / "b"))
    counts = lambda name: tuple(storage.read_published(spark, str(tmp_path / name), "record_reconciliation").first())
    assert counts("a") == (30, 1, 2, 27, 1, 1, 1) and counts("b") == (0,) * 7


def test_csv_export_round_trip(spark, tmp_path):
    from qcspark.plans.analysis import analyse

    rows = fixture_rows()
    rows[0] = rows[0][:2] + (None,) + rows[0][3:]
    rows[1] = rows[1][:5] + (float("inf"),) + rows[1][6:]
    rows[2] = rows[2][:8] + ("",) + rows[2][9:]
    a = analyse(spark.createDataFrame(rows, ASSAY_RESULTS_SCHEMA))
    path = str(tmp_path / "export")
    count = publish.export_csv(a.analysed, path).first()["row_count"]
    assert count == 27
    back = storage.read_csv(spark, path, a.analysed.schema)
    assert _rows(back) == _rows(a.analysed)


def test_publication_is_versioned_and_marked_last(spark, tmp_path):
    from qcspark.plans.analysis import analyse

    a = analyse(spark.createDataFrame(fixture_rows(), ASSAY_RESULTS_SCHEMA))
    out = str(tmp_path / "pub")
    first, counts = publish.publish_qc_tables(a.accepted, a.analysed, a.batches, a.limits, out)
    assert {r["table_name"]: r["row_count"] for r in counts.collect()} == {
        "raw_results": 27, "analysed_results": 27, "batch_summary": 9, "product_control_limits": 2}
    second, _ = publish.publish_qc_tables(a.accepted, a.analysed, a.batches, a.limits, out)
    assert storage.latest_run(spark, out) == second != first
    # Tables written without a completion marker are never read.
    storage.write_table(a.accepted.limit(1), out, "99999999T999999999999-unfinished", "raw_results")
    assert storage.latest_run(spark, out) == second


def test_refresh_after_a_stop_before_publishing_republishes(spark, tmp_path):
    rows = _delivery(fixture_rows())
    delivered = spark.createDataFrame(rows, ASSAY_RESULTS_SCHEMA)
    state = str(tmp_path / "refresh")
    publish.incremental_refresh(delivered, state, max_files=2)
    # The next refresh keeps the remaining files, then stops before publishing.
    _, taken = publish.ingest_new_files(delivered, state)
    assert taken == 2
    taken, summary = publish.incremental_refresh(delivered, state)
    assert taken == 0
    full = str(tmp_path / "full")
    publish.run_analysis(delivered, full)
    a = storage.read_published(spark, f"{state}/published", "analysed_results")
    assert _rows(a) == _rows(storage.read_published(spark, full, "analysed_results").select(*a.columns))
    assert _rows(summary) == _rows(publish.run_summary_of(spark, full))
    again_taken, _ = publish.incremental_refresh(delivered, state)
    assert again_taken == 0


def test_stream_state_is_kept_on_disk_and_the_session_keeps_its_settings(spark, tmp_path):
    from qcspark.streaming.results_stream import STATE_ON_DISK

    spark.createDataFrame(fixture_rows(), ASSAY_RESULTS_SCHEMA).write.parquet(str(tmp_path / "in"))
    usable = spark.createDataFrame([], "product string, limit_version int, control_lower_pct double, control_upper_pct double")
    run_stream(spark, str(tmp_path / "in"), usable, str(tmp_path / "state"))
    assert "RocksDBStateStoreProvider" in (tmp_path / "state/_checkpoint_samples/offsets/0").read_text()
    assert all(spark.conf.get(name, None) is None for name in STATE_ON_DISK)


def test_a_micro_batch_reads_its_changed_samples_once(spark, tmp_path):
    delivered = spark.createDataFrame(fixture_rows(), ASSAY_RESULTS_SCHEMA)
    changed = sample_versions(delivered).drop("conflict").localCheckpoint()
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    usable = spark.createDataFrame([], "product string, limit_version int, control_lower_pct double, control_upper_pct double")
    ResultStream(usable, str(tmp_path))(changed.mapInArrow(count, changed.schema), 0)
    assert read.value == changed.count()


def test_a_backlog_is_taken_in_micro_batches_of_limited_size(spark, tmp_path, monkeypatch):
    from qcspark.streaming import results_stream

    monkeypatch.setattr(results_stream, "BATCH_BYTES", 1, raising=False)
    rows = _delivery(fixture_rows())
    for k in range(3):
        spark.createDataFrame(rows[k::3], ASSAY_RESULTS_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    usable = usable_approved_limits(_approved(spark))
    handler = run_stream(spark, str(tmp_path / "in"), usable, str(tmp_path / "state"))
    assert len(list((tmp_path / "state/changes").iterdir())) == 3
    expected = approved_limit_classification(accepted_results(spark.createDataFrame(rows, ASSAY_RESULTS_SCHEMA)), usable)
    assert _rows(handler.read(spark, "classified")) == _rows(expected)
