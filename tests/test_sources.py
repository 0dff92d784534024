"""Readers: topic selection, spreading small inputs, the checkpoint folder."""

from __future__ import annotations

import datetime
import os

from carepay.schemas import FEED_SCHEMA
from carepay.session import checkpoint_folder
from carepay.sources import read_feed, read_feed_stream, read_text_lines
from carepay.sources.feeds import parse_topic_list
from tests.rows import HEADER_LINE, charge_line
from tests.test_streaming import write_slice


def test_topic_list_is_deduplicated():
    assert parse_topic_list("b, a,b,,") == ["a", "b"]
    assert parse_topic_list(["x", "x"]) == ["x"]
    assert parse_topic_list(None) is None


def test_batch_and_stream_read_only_chosen_topics(spark, workdir):
    folder = workdir + "/feed"
    write_slice(folder, "a.parquet", [("east", 0, 0, 0, charge_line()), ("west", 0, 0, 1, charge_line()), ("other", 0, 0, 2, "x")])
    assert {r.topic for r in read_feed(spark, folder, "east,west").collect()} == {"east", "west"}
    stream = read_feed_stream(spark, folder, topics=["west"])
    q = stream.writeStream.format("memory").queryName("topic_pick").option("checkpointLocation", workdir + "/ck").trigger(availableNow=True).start()
    q.awaitTermination()
    assert [r.topic for r in spark.table("topic_pick").collect()] == ["west"]


def test_rows_are_dealt_out_only_on_request(spark, workdir):
    spark.createDataFrame([("east", 0, i, datetime.datetime(2025, 1, 1), "x") for i in range(20)], FEED_SCHEMA).coalesce(1).write.parquet(workdir + "/feed")
    assert read_feed(spark, workdir + "/feed").rdd.getNumPartitions() == 1
    dealt = read_feed(spark, workdir + "/feed", partitions=4)
    assert dealt.rdd.getNumPartitions() == 4 and sorted(r.offset for r in dealt.collect()) == list(range(20))


def test_checkpoint_folder_comes_from_the_session(spark):
    folder = checkpoint_folder(spark)
    assert folder and folder == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_text_lines_drop_the_header_of_every_file(spark, workdir):
    folder = workdir + "/csv"
    os.makedirs(folder)
    for i in range(3):
        with open(os.path.join(folder, "part{}.csv".format(i)), "w") as f:
            f.write(HEADER_LINE + "\n" + charge_line(f1=str(10000 + i)) + "\n")
    lines = read_text_lines(spark, folder, header=HEADER_LINE).collect()
    assert len(lines) == 3
    assert {r.file_name for r in lines} == {"part0.csv", "part1.csv", "part2.csv"}
    assert all(r.value.startswith("39 - ") for r in lines)
