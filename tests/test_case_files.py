"""Delivered CSV files: odd fields and records, and a comparison with Python's own CSV reader."""

import csv
import io
from collections import Counter

import pytest

from epiframe import entrypoints as jobs
from epiframe.plans.refresh import load_case_files
from epiframe.sources import table_path

HEADER = "date,country,province_state,confirmed,deaths,recovered,active,new_cases,new_deaths,population,continent"
REST = "1,2,3,4,5,6,7,Asia"


def test_odd_fields_and_malformed_records(spark, tmp_path):
    # Made-up files with every oddity that deliveries may have.
    files = [
        ("a", f'{HEADER}\r\n2020-01-01,"Korea, Republic of","Port ""X""",{REST}\r\n\r\n'
              f'2020-01-02,B\\,"",{REST}\r\n2020-01-03,short\r\n2020-01-04, C ,,{REST}'),
        ("b", f'{HEADER}\n"d","e","two\r\nlines\n\nand ""a"", b",{REST}\n2020,x,y,z,{REST}\n""""'),
        ("header only", HEADER + "\n"), ("empty", ""), ("null", None),
    ]
    out = str(tmp_path / "out")
    given = spark.createDataFrame(files, "file_name string, content string")
    for _ in range(2):  # a second run replaces the first
        got = load_case_files(given, out)
    assert got.columns == ["file_name", *HEADER.split(",")]
    assert sorted(tuple(r)[:4] for r in got.fillna("NULL").collect()) == [
        ("a", "2020-01-01", "Korea, Republic of", 'Port "X"'), ("a", "2020-01-02", "B\\", ""),
        ("a", "2020-01-04", " C ", "NULL"), ("b", "d", "e", 'two\r\nlines\n\nand "a", b')]
    rejected = spark.read.parquet(f"{out}/rejected_case_records")
    assert sorted(map(tuple, rejected.collect())) == [
        ("a", "2020-01-03,short"), ("b", '""""'), ("b", f"2020,x,y,z,{REST}")]
    assert dict(map(tuple, spark.read.parquet(f"{out}/case_file_counts").collect())) == {"loaded": 4, "rejected": 3}


def test_long_quoted_field(spark, tmp_path):
    text = 'ab""\n,' * 200_000
    given = spark.createDataFrame([("f", f'{HEADER}\nd,c,"{text}",{REST}')], "file_name string, content string")
    assert load_case_files(given, str(tmp_path)).first().province_state == text.replace('""', '"')


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_same_records_as_csv_module(spark, tables, tmp_path, request):
    tables_dir = request.getfixturevalue(tables)
    got = Counter(map(tuple, jobs.load_case_files(spark, tables_dir, str(tmp_path)).collect()))
    want = Counter()
    for name, content in spark.read.parquet(table_path(tables_dir, "case_files")).select("file_name", "content").collect():
        records = [r for r in csv.reader(io.StringIO(content or "", newline=""), quoting=csv.QUOTE_NOTNULL) if r]
        want.update((name, *r) for r in records[1:] if len(r) == 11)
    assert want and got == want
