"""Landed files merged one after another: what each adds and changes, worked out by hand."""

from __future__ import annotations

from carepay import jobs
from tests.rows import HEADER_LINE, charge_line, file_lines


def write_files(spark, folder, files):
    rows = [(name, n, line) for name, lines in files.items() for n, line in enumerate([HEADER_LINE, *lines], 1)]
    file_lines(spark, rows).write.parquet(folder + "/charge_files.parquet")
    return folder


FILES = {
    "a.csv": [charge_line(f1="1"), charge_line(f1="2"), charge_line(f1="2", f8="5"), "", charge_line(f1="")],
    "b.csv": [charge_line(f1="1"), charge_line(f1="2"), charge_line(f1="3", f4="")],
    "c.csv": [],
    "d.csv": [charge_line(f1="3", f4=""), charge_line(f1="1", f4="")],
}


def test_each_file_is_compared_with_those_before_it(spark, workdir):
    source, table = write_files(spark, workdir + "/in", FILES), workdir + "/table"
    first = jobs.charge_release_loads(spark, source, table)
    assert sorted(map(tuple, first.collect())) == [
        ("a.csv", 4, 1, 2, 0, 0, 2),
        ("b.csv", 3, 0, 1, 1, 1, 3),
        ("c.csv", 0, 0, 0, 0, 0, 3),
        ("d.csv", 2, 0, 0, 1, 1, 3),
    ]
    again = jobs.charge_release_loads(spark, write_files(spark, workdir + "/again", {"d.csv": FILES["d.csv"]}), table)
    assert [tuple(r) for r in again.collect()] == [("d.csv", 2, 0, 0, 0, 2, 3)]


def test_the_last_count_is_the_size_of_the_table(spark, sf0001):
    rows = jobs.charge_release_loads(spark, sf0001).orderBy("file_name").collect()
    assert rows[-1].table_rows == sum(r.added for r in rows) == jobs.charge_batch_etl(spark, sf0001).count()
