"""CSV hand-over files give back exactly what was written, for random awkward values."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens import schemas
from ledgerlens.sources import files

CHARS = st.sampled_from(list('ab,"\'\n\r\t é١　\\;N') + ["None", "null", '""', "\r\n"])
VALUE = st.one_of(st.none(), st.lists(CHARS, max_size=8).map("".join))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(VALUE, VALUE, VALUE, VALUE), min_size=1, max_size=60))
def test_feature_file_round_trip(spark, tmp_path_factory, values):
    rows = [(f"doc/{i}", *v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, schemas.INVOICE_FIELDS)
    path = str(tmp_path_factory.mktemp("csv"))
    files.write_csv(df, path, header=True)
    back = files.read_csv(spark, path, schemas.INVOICE_FIELDS, header=True)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(VALUE, st.one_of(st.none(), st.integers(-5, 9)),
                          st.datetimes(dt.datetime(2000, 1, 1), dt.datetime(2100, 1, 1))), min_size=1, max_size=60))
def test_outcome_file_round_trip(spark, tmp_path_factory, values):
    rows = [(f"inv/{i}", name, code, ts) for i, (name, code, ts) in enumerate(values)]
    df = spark.createDataFrame(rows, files.OUTCOMES)
    path = str(tmp_path_factory.mktemp("csv"))
    files.write_outcomes(df, path)
    assert sorted(files.read_outcomes(spark, path).collect(), key=repr) == sorted(df.collect(), key=repr)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(CHARS, max_size=12).map("".join), min_size=1, max_size=20))
def test_whole_text_files_round_trip(spark, tmp_path_factory, texts):
    folder = tmp_path_factory.mktemp("texts")
    want = {}
    for i, text in enumerate(texts):
        (folder / f"INV{i:04d}.txt").write_bytes(text.encode("utf-8"))
        want[f"INV{i:04d}.txt"] = text
    got = {r["file_name"]: r["text"] for r in files.read_whole_texts(spark, str(folder)).collect()}
    assert got == want
