"""File, table and database round trips lose nothing; keyed writes never duplicate."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.plans import jobs
from ledgerlens.sources import files
from ledgerlens.sources.tables import read_latest, upsert

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}

# Made-up hand-over rows with awkward values.
FIELD_ROWS = [
    ("a", None, "", "  x\t", "0012"),
    ("b", 'q"uote, c', "line\nbreak\r\nz", " ", None),
    ("c", "é ١٢", "\r", '""', ","),
    ("d", "None", "null", "NULL", "\\N"),
]


def test_feature_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(FIELD_ROWS, schemas.INVOICE_FIELDS)
    files.write_csv(df, f"{scratch}/f", header=True)
    back = files.read_csv(spark, f"{scratch}/f", schemas.INVOICE_FIELDS, header=True)
    assert sorted(back.collect()) == sorted(df.collect())


def test_outcome_csv_round_trip_and_strict_read(spark, scratch):
    rows = [
        ("r1", None, None, dt.datetime(2024, 1, 1, 2, 3, 4, 5)),
        ("r2", 'a,"b"\nc', 3, dt.datetime(2024, 1, 1)),
        ("r3", "", -1, dt.datetime(2024, 2, 29, 23, 59, 59, 999999)),
    ]
    df = spark.createDataFrame(rows, files.OUTCOMES)
    files.write_outcomes(df, f"{scratch}/o")
    assert sorted(files.read_outcomes(spark, f"{scratch}/o").collect()) == sorted(df.collect())
    with open(f"{scratch}/o/bad.csv", "w") as fh:
        fh.write('"x","y","not a number","2024-01-01 00:00:00.000000"\n')
    try:
        files.read_outcomes(spark, f"{scratch}/o").collect()
    except Exception as err:
        assert "not a number" in str(err) or "Malformed" in str(err) or "FAILFAST" in str(err)
    else:
        raise AssertionError("a malformed line must fail the read")


def test_whole_text_scan_keeps_bytes_and_empty_files(spark, scratch):
    folder = f"{scratch}/texts"
    os.makedirs(folder)
    content = {"a.txt": "Acme\r\nIBAN 1\n", "b c+d%20.txt": "", "e f.txt": "x", "c.txt": "é　x"}
    for name, text in content.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(text.encode("utf-8"))
    got = {r["file_name"]: r["text"] for r in files.read_whole_texts(spark, folder).collect()}
    assert got == content


def test_binary_folder_listing(spark, scratch):
    folder = f"{scratch}/scans"
    os.makedirs(folder)
    stored = {"SCN1.pdf": b"x\xff", "SCN2.PNG": b"z", "an empty+one%20é.pdf": b""}
    for name, data in {**stored, "_SUCCESS": b"", ".hidden.tmp": b"y"}.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    got = {os.path.basename(r["path"]): bytes(r["content"]) for r in files.read_binary_folder(spark, folder).collect()}
    assert got == stored


def test_mounted_folder_is_not_listed_by_the_driver(spark, scratch):
    for name in ("a.txt", "b.txt"):
        with open(f"{scratch}/{name}", "wb") as fh:
            fh.write(b"x")
    texts = files.read_whole_texts(spark, scratch)
    assert texts.count() == 2 and not texts.inputFiles()


def test_pattern_reads_matching_and_empty_files(spark, scratch):
    stored = {"a b+%20é.pdf": b"x\xff", "empty+%41 é.pdf": b"", "c.txt": b"y"}
    for name, data in stored.items():
        with open(os.path.join(scratch, name), "wb") as fh:
            fh.write(data)
    got = {os.path.basename(r["path"]): bytes(r["content"]) for r in files.read_binary_folder(spark, f"{scratch}/*.pdf").collect()}
    assert got == {name: data for name, data in stored.items() if name.endswith("pdf")}


def test_plan_of_a_large_folder_stays_small(spark, scratch):
    sizes = []
    for count in (10, 300):
        folder = f"{scratch}/{count}"
        os.makedirs(folder)
        for k in range(count):
            open(f"{folder}/{k}.pdf", "wb").close()
        listed = files.empty_files(spark, folder)
        assert listed.count() == count
        sizes.append(len(listed._jdf.queryExecution().toString()))
    assert abs(sizes[1] - sizes[0]) < 200


def test_upsert_replaces_inserts_and_keeps(spark, scratch):
    schema = "k string, v int, day string"
    path = f"{scratch}/t"
    upsert(spark.createDataFrame([("a", 1, "d1"), ("b", 1, "d2"), (None, 5, "d2")], schema), path, "day")
    batch = spark.createDataFrame([("a", 2, "d1"), ("c", 1, "d1")], schema)
    # A merge that stopped half way has stored some of its rows; the retry stores all.
    upsert(batch.where("k = 'a'"), path, "day")
    for _ in range(2):
        upsert(batch, path, "day")
    table = read_latest(spark, path, ["k"], "day", batch.schema)
    assert sorted((r["k"] or "", r["v"]) for r in table.collect()) == [("", 5), ("a", 2), ("b", 1), ("c", 1)]
    plan = table.where("day = 'd1'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_snapshot_rerun_replaces(spark, tables, scratch):
    vendors = spark.read.parquet(f"{tables}/vendor_records.parquet")
    for _ in range(2):
        jobs.write_vendor_snapshot(vendors, f"{scratch}/snap")
    assert jobs.read_vendor_snapshot(spark, f"{scratch}/snap").count() == vendors.count()


def test_alert_job_rerun_does_not_duplicate(spark, tables, scratch):
    checked = spark.read.parquet(f"{tables}/validation_outcomes.parquet")
    first = jobs.alert_job(spark, checked, f"{scratch}/out", "s@example.com", "r@example.com").count()
    second = jobs.alert_job(spark, checked, f"{scratch}/out", "s@example.com", "r@example.com")
    assert second.count() == first
    assert second.groupBy("invoice_ref", "checked_at").count().where(F.col("count") > 1).count() == 0


def test_history_append_adds_rows(spark, tables, scratch):
    profiles = spark.read.parquet(f"{tables}/company_profiles.parquet")
    jobs.history_seed_job(spark, profiles, f"{scratch}/h", n=10)
    assert jobs.history_seed_job(spark, profiles, f"{scratch}/h", n=10).count() == 20
