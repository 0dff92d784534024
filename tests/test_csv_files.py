"""Charge files loaded from CSV files on disk, also where a file is read in several blocks."""

from __future__ import annotations

import logging
import os

import pytest

from carepay import jobs
from carepay.sources import read_landed_lines, read_numbered_lines
from tests.rows import HEADER_LINE, charge_line


def rows_of(df) -> list[str]:
    return sorted(map(str, df.collect()))


def write_csv(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.writelines(line + "\n" for line in lines)


@pytest.fixture()
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture()
def csv_folder(spark, sf0001, workdir):
    """The files of the table of lines, written out."""
    files: dict[str, list] = {}
    for r in read_landed_lines(spark, sf0001 + "/charge_files.parquet").orderBy("file_name", "line_no").collect():
        files.setdefault(r.file_name, []).append(r.line)
    for name, lines in files.items():
        write_csv(workdir + "/csv", name, lines)
    return workdir + "/csv"


def test_lines_are_numbered_across_blocks(spark, sf0001, csv_folder, small_blocks):
    found = read_numbered_lines(spark, csv_folder)
    assert found.rdd.getNumPartitions() > 1
    size = max(os.path.getsize(os.path.join(csv_folder, f)) for f in os.listdir(csv_folder))
    assert size > 3 * 3000  # at least one file lies in several blocks
    whole = {(r.file_name, r.line_no): r.line.lstrip("\ufeff") for r in found.collect()}
    assert whole == {(r.file_name, r.line_no): r.line.lstrip("\ufeff") for r in read_landed_lines(spark, sf0001 + "/charge_files.parquet").collect()}


def test_both_jobs_take_csv_files(spark, sf0001, csv_folder, small_blocks):
    for job in (jobs.charge_batch_etl, jobs.charge_release_loads):
        assert rows_of(job(spark, None, csv_files=csv_folder)) == rows_of(job(spark, sf0001))


def test_files_loaded_from_one_folder_in_turn_both_stay(spark, workdir, caplog):
    landing, table = workdir + "/landing", workdir + "/table"
    write_csv(landing, "a.csv", [HEADER_LINE, charge_line(f1="1"), charge_line(f1="")])
    first = jobs.charge_release_loads(spark, None, table, csv_files=landing)
    assert [tuple(r) for r in first.collect()] == [("a.csv", 2, 1, 1, 0, 0, 1)]
    os.replace(landing + "/a.csv", workdir + "/a.csv")
    write_csv(landing, "b.csv", [HEADER_LINE, charge_line(f1="2")])
    for added in (1, 0):  # the second load finds nothing new
        with caplog.at_level(logging.INFO, logger="carepay.jobs"):
            report = jobs.charge_release_loads(spark, None, table, csv_files=landing)
        assert [tuple(r) for r in report.collect()] == [("b.csv", 1, 0, added, 0, 1 - added, 2)]
        assert caplog.messages[-1] == f"2 rows in {table}"
    assert jobs.tables.read_rejects(spark, table).count() == 1
