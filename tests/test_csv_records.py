"""CSV exports read by several tasks per file, on texts made up for the test."""

from __future__ import annotations

import csv
import os
import random
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.sources.csv_io import read_csv_table, write_raw_csv

SCHEMA = T.StructType().add("id", "integer").add("text", "string").add("more", "string")
PIECES = ["NA", ",NA,", '"', '""', "\n", "\r\n", "é", ",", " ", "x" * 50, "\n\n\n", '",NA,"', "none"]


def awkward_rows(count: int) -> list[tuple]:
    rnd = random.Random(2)
    text = lambda: None if rnd.random() < 0.1 else "".join(rnd.choice(PIECES) for _ in range(rnd.randrange(9)))
    return [(i if i % 7 else None, text(), text()) for i in range(count)]


def test_records_survive_cuts_anywhere(spark):
    """Files are cut every few hundred bytes, mostly inside quotes."""
    rows = awkward_rows(3000) + [(1, "\n".join(['a "line"'] * 400), "NA")]
    df = spark.createDataFrame(rows, SCHEMA)
    folder = tempfile.mkdtemp(prefix="records-") + "/t.csv"
    write_raw_csv(df.coalesce(2), folder)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
        spark.conf.set("spark.sql.files.openCostInBytes", "10")
        found = read_csv_table(spark, folder, SCHEMA, with_position=True).withColumn("task", F.spark_partition_id())
        stored = found.collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len({row.task for row in stored}) > 50
    in_order = sorted(stored, key=lambda row: (row._file, row._row))
    assert [tuple(row)[:3] for row in in_order] == [tuple(row) for row in df.coalesce(2).collect()]


def test_columns_follow_each_files_header(spark):
    folder = tempfile.mkdtemp(prefix="headers-")
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8", newline="") as file:
        file.write('﻿text,note,id\r\n"NA",x,1\r\nNA,"a\r\nb",none\r\n"",,3\r\n,y,4')
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file)
        writer.writerows([["id", "more"], [5, "two\nlines"]])
    found = {tuple(row) for row in read_csv_table(spark, folder, SCHEMA).collect()}
    assert found == {(1, "NA", None), (None, None, None), (3, "", None), (4, None, None), (5, None, "two\nlines")}


def test_an_empty_export_has_no_rows(spark):
    folder = tempfile.mkdtemp(prefix="empty-") + "/t.csv"
    write_raw_csv(spark.createDataFrame([], SCHEMA), folder)
    assert read_csv_table(spark, folder, SCHEMA, with_position=True).columns == ["id", "text", "more", "_file", "_row"]
    assert read_csv_table(spark, folder, SCHEMA).count() == 0
