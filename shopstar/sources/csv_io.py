"""CSV exports: read raw tables shipped as CSV, and write/read the master table as CSV.

Raw exports carry a byte-order mark, a header line, quoted text with doubled inner quotes and
line breaks inside quotes, and an unquoted ``NA`` for missing values.

Spark splits files at line breaks, so one file is read by several tasks.  A line break ends a
record only outside quotes, which a task can't tell from its own part of the file.  The quotes of
each part are therefore counted first: an odd number up to a part's start means that it starts
inside quotes.  With that known, every task puts its lines together to records on its own.  Only
records that reach over the end of a part are joined afterwards, at most one for each part.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.session import checkpoint_root

#: Token a raw CSV export writes, unquoted, for a missing value.
NA_TOKEN = "NA"

#: Null token for reading exports back: a character that never occurs in the text, so that
#: only an unquoted empty field is NULL and a quoted "" stays an empty text.
NO_NULL_TOKEN = "\u0000"

BYTE_ORDER_MARK = "\ufeff"

#: A piece of a record, or all of it: whether the record begins and ends in it, and its place.
_PIECES = "_file string, _row long, begins boolean, ends boolean, text string"


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of the lines of whole file parts, which come in order."""
    names = ["_file", "_row", "begins", "ends", "text"]
    kinds = [pa.string(), pa.int64(), pa.bool_(), pa.bool_(), pa.string()]
    part, inside, lines, row, begins, count = None, False, [], 0, True, 0
    for batch in batches:
        files, starts, quoted, odd, texts = (batch.column(i) for i in range(5))
        if not batch.num_rows:
            continue
        first, last = ((files[i].as_py(), starts[i].as_py()) for i in (0, batch.num_rows - 1))
        if part == first == last and not inside and not odd.true_count:
            # No line of this part has an open quote: each is a record.
            rows = pa.array(range(part[1] + count, part[1] + count + batch.num_rows), pa.int64())
            yes = pa.array([True] * batch.num_rows)
            yield pa.record_batch([files, rows, yes, yes, texts], names=names)
            count += batch.num_rows
            continue
        done = []
        for file, start, starts_inside, flips, text in zip(*(c.to_pylist() for c in (files, starts, quoted, odd, texts))):
            if (file, start) != part:
                if lines:
                    done.append((part[0], row, begins, False, "\n".join(lines)))
                part, inside, lines, count = (file, start), starts_inside, [], 0
                begins, row = not inside, start
            elif not lines:
                begins, row = True, start + count
            lines.append(text)
            count += 1
            inside ^= flips
            if not inside:
                done.append((file, row, begins, True, "\n".join(lines)))
                lines = []
        yield pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*done)) or [()] * 5, kinds)], names=names)
    if lines:
        yield pa.record_batch([pa.array([v], k) for v, k in zip((part[0], row, begins, False, "\n".join(lines)), kinds)],
                              names=names)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files, headers included, as ``text`` with their place ``_file``, ``_row``.

    ``_row`` grows along a file.  The lines are stored once in the shared checkpoint folder, so
    that both passes see the same parts of files even when executors come and go.
    """
    checkpoint_root(spark)
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
                     ((F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2 == 1).alias("odd"),
                     "value").checkpoint())
    earlier = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each part of a file, and only those that start inside quotes.
    quoted = (lines.groupBy("_file", "_start").agg(F.count_if("odd").alias("quotes"))
                   .withColumn("before", F.sum("quotes").over(earlier)).where("before % 2 = 1")
                   .select("_file", "_start", F.lit(True).alias("quoted")))
    pieces = (lines.join(F.broadcast(quoted), ["_file", "_start"], "left")
                   .select("_file", "_start", F.coalesce("quoted", F.lit(False)).alias("quoted"), "odd", "value")
                   .mapInArrow(_join_lines, _PIECES))
    cut = pieces.where("NOT (begins AND ends)")
    along = Window.partitionBy("_file").orderBy("_row")
    joined = (cut.withColumn("record", F.count_if("begins").over(along)).groupBy("_file", "record")
                 .agg(F.min("_row").alias("_row"), F.sort_array(F.collect_list(F.struct("_row", "text"))).alias("all"))
                 .select("_file", "_row", F.array_join("all.text", "\n").alias("text")))
    return pieces.where("begins AND ends").select("_file", "_row", "text").union(joined)


def _without_na(record: str) -> Column:
    """A record with its unquoted NA fields empty.  Every second piece between quotes is quoted."""
    pieces = F.transform(F.split(record, '"', -1), lambda piece, i: F.when(
        i % 2 == 0, F.regexp_replace(piece, f"(^|,){NA_TOKEN}(?=,|$)", "$1")).otherwise(piece))
    return F.when(F.contains(F.col(record), F.lit(NA_TOKEN)), F.array_join(pieces, '"')).otherwise(F.col(record))


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, with_position: bool = False) -> DataFrame:
    """Read CSV exports (a file or a folder of files) with a declared schema.

    Each file's columns are found by its own header, in any order; unknown ones are ignored,
    missing ones are NULL, and so is a value that does not fit its column's type.  An unquoted
    ``NA`` or an empty unquoted field is NULL; quoted, both are text.  White space is kept.
    ``with_position`` adds ``_file`` and ``_row``, the place of each row in its file.
    """
    records = read_records(spark, path).withColumn("text", F.regexp_replace("text", "\r$", "")).where("text <> ''")
    at_start = F.col("_row") == 0
    headers = records.where(at_start).select("_file", F.ltrim("text", F.lit(BYTE_ORDER_MARK)).alias("header"))
    rows = records.where(~at_start).withColumn("text", _without_na("text"))
    # Files written by one job share a header; there are few different ones.
    kinds = [row["header"] for row in headers.select("header").distinct().collect()]
    position = ["_file", "_row"] if with_position else []
    tables = []
    for header in kinds:
        same = rows
        if len(kinds) > 1:
            same = rows.join(headers.where(F.col("header") == header).select("_file"), "_file", "left_semi")
        names = next(csv.reader([header]))
        fields = F.from_csv("text", ", ".join(f"c{i} string" for i in range(len(names))), _CSV_OPTIONS)
        columns = [F.col(f"fields.c{names.index(f.name)}").try_cast(f.dataType).alias(f.name) if f.name in names
                   else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        tables.append(same.withColumn("fields", fields).select(*columns, *position))
    if not tables:
        places = T.StructType().add("_file", "string").add("_row", "long")
        return spark.createDataFrame([], T.StructType([*schema.fields, *(places.fields if with_position else [])]))
    return reduce(DataFrame.union, tables)


_CSV_OPTIONS = {"quote": '"', "escape": '"', "nullValue": NO_NULL_TOKEN, "emptyValue": "", "multiLine": "true",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_raw_csv(df: DataFrame, path: str) -> None:
    """Write a table as a raw-style CSV export, a folder of files in the order of its partitions.

    Each file starts with a byte-order mark and a header.  Texts are quoted, with inner quotes
    doubled and line breaks kept; NULL is an unquoted NA.
    """
    def quoted(text: Column) -> Column:
        return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))

    fields = [F.coalesce(quoted(F.col(f"`{f.name}`")) if isinstance(f.dataType, T.StringType)
                         else F.col(f"`{f.name}`").cast("string"), F.lit(NA_TOKEN)) for f in df.schema.fields]
    header = F.lit(BYTE_ORDER_MARK + ",".join('"' + name.replace('"', '""') + '"' for name in df.columns))
    line = F.concat_ws(",", *fields)
    # The low bits of the id number the rows of a partition.
    is_first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    (df.select(line.alias("line"), is_first.alias("is_first"))
       .select(F.explode(F.when(F.col("is_first"), F.array(header, "line")).otherwise(F.array("line"))).alias("value"))
       .write.mode("overwrite").option("lineSep", "\n").text(path))


def write_master_csv(df: DataFrame, path: str) -> None:
    """Export a table to a folder of CSV files with one header line per file.

    Text holding commas, quotes or line breaks is quoted with doubled inner quotes; NULL is
    an empty field and an empty text is written as "" so the two stay apart on read-back.
    """
    (df.write.mode("overwrite")
       .option("header", True)
       .option("escape", '"')
       .option("nullValue", "")
       .option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def read_master_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_master_csv` back with its schema."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("nullValue", NO_NULL_TOKEN)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))
