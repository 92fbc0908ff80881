"""The streamed attendance table equals the direct one, whatever the order of files and stops."""

import pytest

from rollcall.operators.attendance import attendance_daily
from rollcall.sources.tables import Tables
from rollcall.streaming import attendance as stream

from tests.helpers import data_dir, multiset


@pytest.fixture(scope="module")
def files(spark):
    """The half-day rows by export file; rows that came late stand in a later term's file."""
    rows = Tables(spark, data_dir("odd")).attendance.cache()
    return rows, sorted(r[0] for r in rows.select("source_file").distinct().collect() if r[0] is not None)


def land(rows, name, folder):
    rows.where(rows["source_file"] == name).coalesce(1).write.mode("append").partitionBy("school_id", "source_file").parquet(folder)


def rates(df):
    return multiset([tuple(r[c] for c in ("school_id", "date", "student_code", "rate")) for r in df.collect()])


@pytest.mark.parametrize("newest_first", [False, True])
def test_any_order_of_files(spark, files, tmp_path, newest_first):
    rows, names = files
    names = names[::-1] if newest_first else names
    landing, root = str(tmp_path / "landing"), str(tmp_path / "table")
    cuts = [names[:1], names[1:len(names) // 2], names[len(names) // 2:]]
    for part in cuts:
        for name in part:
            land(rows, name, landing)
        got = stream.run_attendance_stream(spark, landing, root, compact_after=1)
    want = rates(attendance_daily(rows.where("source_file IS NOT NULL")))
    assert want and rates(got) == want
    assert rates(stream.run_attendance_stream(spark, landing, root)) == want  # nothing new


def test_resumes_after_a_crash_in_the_middle_of_a_batch(spark, files, tmp_path, monkeypatch):
    rows, names = files
    landing, root = str(tmp_path / "landing"), str(tmp_path / "table")
    for name in names:
        land(rows, name, landing)
    write = stream._write_sums

    def write_then_fail(spark, sums, sums_root, kind, index):
        write(spark, sums, sums_root, kind, index)
        if kind == stream.BATCHES:
            raise RuntimeError("stopped after the batch was written, before it was committed")

    monkeypatch.setattr(stream, "_write_sums", write_then_fail)
    with pytest.raises(Exception, match="stopped after the batch"):
        stream.run_attendance_stream(spark, landing, root)
    monkeypatch.setattr(stream, "_write_sums", write)
    got = stream.run_attendance_stream(spark, landing, root)
    assert rates(got) == rates(attendance_daily(rows.where("source_file IS NOT NULL")))
