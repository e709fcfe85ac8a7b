"""CSV files against the standard library's reader."""

import csv
import io
import random

import pytest

from delayscope.sources.csv_records import read_csv_records


def made_up_fields(seed, n):
    """Invented texts with everything that makes CSV hard."""
    pick = random.Random(seed)
    parts = ["a", "é漢", '"', ",", "\n", "\r\n", " ", "\t", "7.5", "", "\n\n", '""', ",\n\"", "🙂", "word " * 30]
    return [["".join(pick.choices(parts, k=pick.randint(0, 6))) for _ in range(3)] for _ in range(n)]


def written(path, rows, names=("x", " Y ", "z"), end="\n", quoting=csv.QUOTE_MINIMAL, mark="\ufeff"):
    out = io.StringIO()
    csv.writer(out, lineterminator=end, quoting=quoting).writerows([names, *rows])
    path.write_bytes((mark + out.getvalue()).encode())


def found(spark, path):
    rows = read_csv_records(spark, str(path))[0].collect()
    return {(r.file.rsplit("/", 1)[1], r.record): r.fields for r in rows}


@pytest.mark.parametrize("size", ["128m", "700"])
def test_same_records_as_the_plain_reader(spark, tmp_path, size):
    """Small splits cut records and quoted fields anywhere."""
    files = {f"{i}.csv": made_up_fields(i, 90) for i in range(4)}
    files["0.csv"] = [r for r in files["0.csv"] if any(r)]
    for i, (name, rows) in enumerate(files.items()):
        written(tmp_path / name, rows, end=["\n", "\r\n"][i % 2], quoting=[csv.QUOTE_MINIMAL, csv.QUOTE_ALL][i // 2])
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        got = found(spark, tmp_path)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {(name, i): row for name, rows in files.items() for i, row in enumerate(rows, 2)}


def test_names_blank_lines_and_empty_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text('one , "two"\n\n1,2\n\r\n,\n"",x', encoding="utf-8")
    (tmp_path / "b.csv").write_text("", encoding="utf-8")
    (tmp_path / "c.csv").write_text("only,names\n", encoding="utf-8")
    rows, layouts = read_csv_records(spark, str(tmp_path))
    assert [names[0] for names in layouts] == ["one", "only"]
    with pytest.raises(ValueError, match=r"c\.csv.*'one'"):
        read_csv_records(spark, str(tmp_path), ["ONE"])
    rows = rows.orderBy("record").collect()
    assert [(r.record, r.fields) for r in rows] == [(2, ["1", "2"]), (3, ["", ""]), (4, ["", "x"])]
