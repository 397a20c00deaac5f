"""Landed CSV files: header checks and text rows, on the tables and on made-up files."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same_rows
from tripyard.plans import jobs
from tripyard.sources import landed, reference_sql
from tripyard.schema import SOURCE_COLUMNS

WHEN = dt.datetime(2031, 4, 1, tzinfo=dt.timezone.utc)
HEADER = ",".join(SOURCE_COLUMNS)
LINE = "1,2031-03-07 08:00:00,2031-03-07 08:10:00,1,1.0,-73.98,40.75,1,N,-73.97,40.76,1,7.0,0.0,0.5,2.0,0.0,0.3,9.8"


@pytest.mark.parametrize("name", ["landed_file_validation", "csv_directory_scan"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, data_dir, folder, name):
    tables = f"{data_dir}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, tables), tables, reference_sql(name))


def files(spark, *items):
    return spark.createDataFrame([(p, WHEN, c) for p, c in items], "path string, landed_at timestamp, content string")


def reorder(line: str, order: list[int]) -> str:
    parts = line.split(",")
    return ",".join(parts[i] for i in order)


def test_reordered_columns_give_the_same_rows(spark):
    order = list(reversed(range(19)))
    df = files(
        spark,
        ("incoming/2031-03/a.csv", f"{HEADER}\n{LINE}\n"),
        ("incoming/2031-03/b.csv", f"{reorder(HEADER, order)}\r\n{reorder(LINE, order)}\r\n"),
    )
    rows = [tuple(r)[1:] for r in landed.csv_text_rows(df).collect()]
    assert len(rows) == 2 and rows[0] == rows[1]


def test_quotes_markers_missing_and_extra_columns(spark):
    header = HEADER.replace(",total_amount", "") + ",cbd_fee"
    line = LINE.rsplit(",", 1)[0].replace("1,N,", '1,"N, or ""Y""",').replace(",2.0,", ",NA,") + ",0.75"
    df = files(
        spark,
        ("incoming/2031-03/a.csv", f"{header}\n{line}\n\n"),
        ("incoming/2031-03/empty.csv", f"{HEADER}\n"),
        ("incoming/2031-03/skip.txt", f"{HEADER}\n{LINE}\n"),
        ("incoming/2031-03/archive/old.csv", f"{HEADER}\n{LINE}"),
    )
    rows = landed.csv_text_rows(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.store_and_fwd_flag == 'N, or "Y"' and r.tip_amount is None and r.total_amount is None
    assert r.vendor_id == "1" and r.fare_amount == "7.0"
    checks = {c.path: c for c in landed.landed_file_validation(df).collect()}
    assert checks["incoming/2031-03/a.csv"].status == "missing_columns"
    assert checks["incoming/2031-03/a.csv"].missing_columns == ["total_amount"]
    assert checks["incoming/2031-03/a.csv"].extra_columns == ["cbd_fee"]
    assert checks["incoming/2031-03/a.csv"].data_lines == 1
    assert checks["incoming/2031-03/empty.csv"].status == "ok" and checks["incoming/2031-03/empty.csv"].data_lines == 0
    assert checks["incoming/2031-03/skip.txt"].status == "skipped"
    assert checks["incoming/2031-03/archive/old.csv"].status == "skipped"
    assert checks["incoming/2031-03/archive/old.csv"].data_lines == 1


def test_reads_a_directory_of_files(spark, scratch):
    import os

    os.makedirs(f"{scratch}/incoming/2031-03")
    with open(f"{scratch}/incoming/2031-03/a.csv", "w") as fh:
        fh.write(f"{HEADER}\n{LINE}\n{LINE}\n")
    with open(f"{scratch}/incoming/2031-03/b.txt", "w") as fh:
        fh.write(f"{HEADER}\n{LINE}\n")
    found = landed.read_landed_directory(spark, scratch)
    assert sorted(r.path for r in found.collect()) == ["incoming/2031-03/a.csv", "incoming/2031-03/b.txt"]
    rows = landed.csv_text_rows(found).collect()
    assert len(rows) == 2 and {r.path for r in rows} == {"incoming/2031-03/a.csv"}


def test_unnamed_header_columns_keep_their_place(spark):
    df = files(spark, ("incoming/2031-03/a.csv", f"{HEADER}\n{LINE}\n"), ("incoming/2031-03/b.csv", f",{HEADER}\n0,{LINE}\n"))
    rows = [tuple(r)[1:] for r in landed.csv_text_rows(df).collect()]
    assert len(rows) == 2 and rows[0] == rows[1]
    assert [c.extra_columns for c in landed.landed_file_validation(df).collect()] == [[], []]


def test_long_quoted_fields_and_quotes_left_open(spark):
    long = LINE.replace(",N,", ',"' + '""' * 10_000 + ',",')
    left_open = LINE.rsplit(",", 1)[0] + ',"9.8'
    df = files(spark, ("incoming/2031-03/a.csv", f"{HEADER}\n{long}\n{left_open}\n"))
    rows = sorted(landed.csv_text_rows(df).collect(), key=lambda r: len(r.store_and_fwd_flag))
    assert [r.store_and_fwd_flag for r in rows] == ["N", '"' * 10_000 + ","]
    assert [r.total_amount for r in rows] == ['"9.8', "9.8"]
