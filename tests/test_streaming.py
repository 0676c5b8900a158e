"""Streaming jobs: restarts, repeated and late rows leave the batch answer."""

from __future__ import annotations

import datetime as dt

from ledgerlens import schemas
from ledgerlens.operators import ocr, outcomes
from ledgerlens.plans import jobs
from ledgerlens.streaming import jobs as streams
from ledgerlens.streaming import overdue
from ledgerlens.streaming.sinks import run_to_end


def _feed(spark, chunks, schema, folder, start_query):
    """Append each chunk to the source folder and run the stream after each one (a restart)."""
    for rows in chunks:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/source")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/source")
        run_to_end(start_query(stream, f"{folder}/checkpoint"))


T0 = dt.datetime(2024, 1, 10, 9, 0, 0)


def test_alert_stream_has_one_alert_per_check(spark, scratch):
    # Made-up outcomes for the test.
    a = ("inv/1", "Acme", 2, T0)
    b = ("inv/2", "Beta, Ltd", 3, T0 + dt.timedelta(hours=1))
    c = ("inv/3", None, 4, T0)
    ok = ("inv/4", "Acme", 1, T0)
    chunks = [[a, ok], [a, b], [b, c, a]]
    outbox = f"{scratch}/outbox"
    _feed(spark, chunks, schemas.VALIDATION_OUTCOMES, scratch,
          lambda s, cp: streams.alert_outbox_stream(spark, s, outbox, cp, "s@example.com", "r@example.com"))
    got = sorted(jobs.read_outbox(spark, outbox).collect())
    all_rows = spark.createDataFrame([a, b, c, ok], schemas.VALIDATION_OUTCOMES)
    want = sorted(outcomes.alert_messages(all_rows, "s@example.com", "r@example.com").collect())
    assert got == want and len(got) == 3


def test_rows_are_dealt_before_copies_are_sought(spark):
    log = spark.createDataFrame([("Acme", True, "made up for the test", T0, None)], schemas.VALIDATION_LOG)
    plan = streams.count_hours(log)._jdf.queryExecution().executedPlan().toString()
    before = plan.split("Exchange hashpartitioning(company")[1]
    assert "Scan" in before and "HashAggregate" not in before


def test_hourly_counts_take_late_and_repeated_rows(spark, scratch):
    # Made-up audit rows for the test, one of them appended about two years late.
    late = ("Acme", False, "x", T0 - dt.timedelta(days=700), None)
    rows1 = [("Acme", True, "p", T0, None), ("Beta", False, "x", T0 + dt.timedelta(minutes=5), None)]
    rows2 = [late, rows1[0], ("Acme", None, None, T0 + dt.timedelta(minutes=30), None), (None, True, None, None, None)]
    rows3 = [late, ("Acme", True, "p", T0 + dt.timedelta(days=1), None)]
    out = f"{scratch}/hourly"
    _feed(spark, [rows1, rows2, rows3], schemas.VALIDATION_LOG, scratch,
          lambda s, cp: streams.hourly_check_counts_stream(spark, s, f"{out}/counts", f"{out}/rows", cp))
    got = sorted(tuple(r) for r in streams.read_hourly_counts(spark, f"{out}/counts").collect())
    assert got == [
        (dt.datetime(2022, 2, 9, 9, 0), 1, 1),
        (dt.datetime(2024, 1, 10, 9, 0), 2, 1),
        (dt.datetime(2024, 1, 11, 9, 0), 1, 0),
    ]


def test_hourly_counts_read_only_the_days_asked_for(spark, scratch):
    # Made-up audit rows over ten days.
    rows = [("Acme", True, "p", T0 + dt.timedelta(days=d), None) for d in range(10)]
    log = spark.createDataFrame(rows, schemas.VALIDATION_LOG).selectExpr("*", "string(date(date_of_check)) as check_day")
    log.write.partitionBy("check_day").parquet(f"{scratch}/rows")
    day = streams.read_days(spark, f"{scratch}/rows", ["2024-01-12"])
    assert "PartitionFilters: [isnotnull(check_day" in day._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r)[:3] for r in streams.count_hours(day).collect()] == [(dt.datetime(2024, 1, 12, 9), 1, 0)]


def test_times_do_not_depend_on_the_session_zone(spark):
    # 02:30 does not exist on this day in New York.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.sql("""select 'i' as invoice_ref, 'Acme' as vendor_name, 2 as status_code,
            timestamp_ntz'2024-03-10 02:30:00.5' as checked_at""")
        body = outcomes.alert_messages(rows, "s@example.com", "r@example.com").first()["body"]
        log = rows.selectExpr("'Acme' as company", "false as validation_success", "checked_at as date_of_check")
        hour = streams.count_hours(log).selectExpr("string(hour)", "hour_month").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert "failed on 2024-03-10 02:30:00.500000 with" in body
    assert tuple(hour) == ("2024-03-10 02:00:00", "2024-03")


def test_recognition_stream_matches_batch(spark, scratch):
    # Made-up recogniser responses for the test.
    pages = [{"lines": [{"text": "Acme"}, {"text": "IBAN 1"}]}]
    r = [
        ("op1", "doc/a", T0, "running", None),
        ("op1", "doc/a", T0 + dt.timedelta(seconds=2), "failed", []),
        ("op2", "doc/a", T0 + dt.timedelta(seconds=9), "succeeded", pages),
        ("op3", "doc/b", T0, "notStarted", None),
        ("op4", "doc/c", T0 + dt.timedelta(seconds=3), "failed", None),
    ]
    # The success of doc/a arrives before its earlier failure; copies arrive again later.
    chunks = [[r[2], r[3]], [r[1], r[0], r[2]], [r[4], r[1]]]
    state = f"{scratch}/state"
    _feed(spark, chunks, schemas.OCR_RESULTS, scratch,
          lambda s, cp: streams.recognition_stream_texts(spark, s, state, cp))
    got = sorted(streams.read_recognised_texts(spark, state).collect())
    want = sorted(ocr.latest_recognition(spark.createDataFrame(r, schemas.OCR_RESULTS)).collect())
    assert got == want
    assert {x["document_path"]: x["text"] for x in got}["doc/a"] == "Acme\nIBAN 1\n"


def test_scan_stream_checks_each_file_once(spark, scratch, small_tables):
    files = spark.read.parquet(f"{small_tables}/invoice_files.parquet").limit(40).collect()
    vendors = spark.read.parquet(f"{small_tables}/vendor_records.parquet")
    jobs.write_vendor_snapshot(vendors, f"{scratch}/snapshot")
    chunks = [files[:15], files[15:30], files[30:]]
    out = f"{scratch}/out"
    _feed(spark, chunks, schemas.INVOICE_FILES, scratch,
          lambda s, cp: streams.scan_stream_outcomes(spark, s, f"{scratch}/snapshot", out, cp))
    got = streams.read_scan_outcomes(spark, out)
    batch = jobs.scan_to_outcome_run(
        spark, spark.createDataFrame(files, schemas.INVOICE_FILES), vendors, f"{scratch}/batch"
    )
    cols = ["path", "recognition_status", "vendor_name", "status_code", "validation_success", "comments"]
    assert sorted(got.select(cols).collect()) == sorted(batch.select(cols).collect())
    assert got.count() == got.select("path").distinct().count()
    assert streams.read_scan_audit_rows(spark, out).count() == got.count()


def test_scan_stream_over_a_real_folder(spark, scratch, small_tables):
    import os

    from ledgerlens.sources import files as file_sources

    vendors = spark.read.parquet(f"{small_tables}/vendor_records.parquet")
    jobs.write_vendor_snapshot(vendors, f"{scratch}/snapshot")
    texts = spark.read.parquet(f"{small_tables}/invoice_texts.parquet").where("text <> ''").limit(6).collect()
    folder = f"{scratch}/landing"
    os.makedirs(folder)
    out = f"{scratch}/out"
    for batch in (texts[:3], texts[3:]):
        for r in batch:
            name = r["doc_path"].rsplit("/", 1)[-1].replace(".txt", ".pdf")
            with open(os.path.join(folder, name), "wb") as fh:
                fh.write(r["text"].encode("utf-8"))
        with open(os.path.join(folder, "_SUCCESS"), "wb") as fh:
            fh.write(b"")
        stream = file_sources.stream_binary_folder(spark, folder, max_files_per_trigger=2)
        run_to_end(streams.scan_stream_outcomes(spark, stream, f"{scratch}/snapshot", out, f"{scratch}/cp"))
    got = streams.read_scan_outcomes(spark, out).collect()
    assert len(got) == 6 and len({r["path"] for r in got}) == 6
    assert all(r["recognition_status"] == "succeeded" for r in got)


def test_scan_stream_gives_empty_files_one_outcome(spark, scratch, small_tables):
    import os

    from ledgerlens.sources import files as file_sources

    jobs.write_vendor_snapshot(spark.read.parquet(f"{small_tables}/vendor_records.parquet"), f"{scratch}/snapshot")
    folder, out = f"{scratch}/landing", f"{scratch}/out"
    # Made-up scans: the second run finds only an empty one, the third nothing new.
    for run in ({"day 1/a.pdf": b"Nobody Ltd\n", "day 1/empty+1.pdf": b"", "day 1/notes.txt": b""}, {"day 2/empty.pdf": b""}, {}):
        for name, data in run.items():
            os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
            with open(f"{folder}/{name}", "wb") as fh:
                fh.write(data)
        stream = file_sources.stream_binary_folder(spark, f"{folder}/*")
        run_to_end(streams.scan_stream_outcomes(spark, stream, f"{scratch}/snapshot", out, f"{scratch}/cp", folder=folder))
    got = sorted((r["path"].split("landing/")[1], r["status_code"]) for r in streams.read_scan_outcomes(spark, out).collect())
    assert got == [("day 1/a.pdf", -1), ("day 1/empty+1.pdf", 0), ("day 2/empty.pdf", 0)]


def test_overdue_requests_are_warned_of_once(spark, scratch):
    def poll(op, seconds, status="running"):
        return (op, f"doc/{op}", T0 + dt.timedelta(seconds=seconds), status, None)

    # Made-up polls. c's timely answer and b's earlier first poll come in late.
    chunks = [
        [poll("a", 0), poll("a", 1), poll("b", 0), poll("c", 0), poll("d", 0), poll("d", 2, "succeeded")],
        [poll("a", 3), poll("b", 2, "failed"), poll("e", 3)],
        [poll("c", 1, "succeeded"), poll("a", 9, "failed"), poll("a", 3)],
        [poll("b", -5), poll("f", 40 * 86400)],
    ]
    out, warned = f"{scratch}/overdue", []
    for chunk in chunks:
        _feed(spark, [chunk], schemas.OCR_RESULTS, scratch, lambda s, cp: overdue.overdue_requests_stream(spark, s, out, cp))
        warned.append(sorted(r["operation_id"] for r in overdue.read_warnings(spark, out).collect()))
    assert warned == [[], ["a", "c"], ["a", "c", "e"], ["a", "b", "c", "e"]]
    got = {r["operation_id"]: r["answered_at"] for r in overdue.read_overdue_requests(spark, out).collect()}
    assert got == {"a": T0 + dt.timedelta(seconds=9), "b": T0 + dt.timedelta(seconds=2), "e": None}
