"""CSV files by their own headers, with quotes and line breaks inside fields."""

import pytest

from tarmac.sources.readers import read_csv_columns
from tarmac.sources.sinks import read_csv_seed, write_csv

# Deliberately awkward texts, made up for the test.
ODD = ['a,b', 'say "hi"', 'two\nlines', 'cr\r\nlf', 'lone\rcr', '  padded  ', '"', '\\', 'back\\"slash', 'é ü', "", None, '\n', "'", '#x', '""', ',', 'NA']


@pytest.fixture
def deliver(tmp_path):
    def write(**files):
        for name, text in files.items():
            (tmp_path / f"{name}.csv").write_bytes(text.encode())
        return str(tmp_path)

    return write


def test_columns_are_found_by_each_files_header(spark, deliver):
    folder = deliver(one='a,b,c\n1,"x\ny",3\n,,\n', two='﻿c,extra,"a",b\r\n6,"say ""hi""",4,"5,5"\r\n', three="b,a,c\n")
    rows = read_csv_columns(spark, folder, ["a", "b"]).collect()
    assert sorted(rows, key=str) == sorted([("1", "x\ny"), (None, None), ("4", "5,5")], key=str)


def test_a_missing_column_fails(spark, deliver):
    with pytest.raises(ValueError, match="missing columns.*b"):
        read_csv_columns(spark, deliver(one="a,b\n1,2\n", two="a,c\n1,2\n"), ["a", "b"])


def test_a_damaged_row_fails(spark, deliver):
    with pytest.raises(Exception):
        read_csv_columns(spark, deliver(one="a,b\n1,2\n1,2,3\n"), ["a", "b"]).collect()


def test_every_text_survives_saving(spark, tmp_path):
    rows = [(str(i), text, "end") for i, text in enumerate(ODD)]
    path = str(tmp_path / "saved")
    write_csv(spark.createDataFrame(rows, "n string, text string, last string").repartition(2), path)
    assert sorted(map(tuple, read_csv_seed(spark, path, "n string, text string, last string").collect())) == sorted(rows)
    assert sorted(map(tuple, read_csv_columns(spark, path, ["n", "text", "last"]).collect())) == sorted(rows)


def test_many_tasks_read_a_large_file_unless_a_row_goes_over_lines(spark, deliver, monkeypatch):
    monkeypatch.setattr("tarmac.sources.readers.LARGE_FILE_BYTES", 10_000)
    rows = [(str(n), f'say "{n}", twice') for n in range(5000)]
    text = "a,b\n" + "".join(f'{n},"say ""{n}"", twice"\r\n' for n in range(5000))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        plain = read_csv_columns(spark, deliver(one=text), ["a", "b"])
        assert plain.rdd.getNumPartitions() > 1 and sorted(map(tuple, plain.collect())) == sorted(rows)
        broken = read_csv_columns(spark, deliver(one=text + '5000,"two\nlines"\n'), ["a", "b"])
        assert sorted(map(tuple, broken.collect())) == sorted([*rows, ("5000", "two\nlines")])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
