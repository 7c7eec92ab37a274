"""Delimited files with made-up odd texts read back whole, and sheets with names on line 2."""

from __future__ import annotations

import csv
from collections import Counter

import pytest

from tessera.plans import credit
from tessera.sources.delimited import fields, read_quoted, read_sheets

ODD = [None, "", " ", "a,b", 'say "hi"', '"', "two\nlines", "cr\r\nlf", "back\\slash\\", "\ttab ", "é 漢字", "NA", "null", "'", ",", "\n"]


def _line(row: list[str | None]) -> str:
    return ",".join("" if x is None else '"' + x.replace('"', '""') + '"' if x == "" or any(c in x for c in ',"\n\r') or x != x.strip() else x
                    for x in row)


@pytest.mark.parametrize("files", [1, 4])
def test_quoted_files(spark, tmp_path, files):
    rows = [[str(i), ODD[i % len(ODD)], ODD[(i * 7 + i // 16) % len(ODD)]] for i in range(160)] + [["1", None, ""]] * 3
    for file in range(files):
        (tmp_path / f"{file}.csv").write_text("\n".join([",first,second name", *map(_line, rows[file::files])]) + "\n", newline="")
    got = read_quoted(spark, str(tmp_path))
    assert got.columns == ["_c0", "first", "second name"]
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, rows))


@pytest.mark.parametrize("files", [1, 5])
def test_sheets(spark, tmp_path, files):
    """Sheets cut into many blocks, with their columns in another order in every second file."""
    names = ["ID", "LIMIT_BAL", "default payment next month"]
    rows = [[i, i * 10 + 1 if i % 3 else None, i % 2] for i in range(3000)]
    for file in range(files):
        turn = -1 if file % 2 else 1
        with open(tmp_path / f"{file}.csv", "w", newline="") as out:
            csv.writer(out, lineterminator="\n").writerows([["", "X1", "Y"], names[::turn], *[row[::turn] for row in rows[file::files]]])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        got = read_sheets(spark, str(tmp_path), ["ID", "LIMIT_BAL", "default_payment_next_month", "AGE"]).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert Counter(map(tuple, got)) == Counter((str(i), limit and str(limit), str(label), None) for i, limit, label in rows)


def test_account_sheet_types(spark, sf001):
    accounts = credit.accounts(spark, sf001)
    assert list(credit.SHEET_TYPES.items()) == [(x.name, x.dataType.simpleString()) for x in accounts.schema]


def test_fields(spark):
    row = spark.createDataFrame([('"a";b; "c" ;"";";"',)], "line string").select(fields("line", ";").alias("row")).first().row
    assert row == ["a", "b", ' "c" ', "", '"', '"']
