"""Token ids of documents in ORC files, laid out for reading in parallel and by document.

Files follow each other in ``doc_id`` order.  ORC stores the ids with integer run-length
encoding in stripes that separate tasks can read; row indexes and Bloom filters on ``doc_id``
let a reader skip stripes and row groups that cannot hold a document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.batches import slices
from shopstar.llm.encoding import END_ID, byte_bpe_file, word_encoder
from shopstar.session import scratch_folder

STRIPE_BYTES = 64 << 20
ROWS_PER_INDEX = 1000
#: Texts encoded together: words they share are looked up once.
TEXTS_AT_ONCE = 1000

_END = np.array([END_ID], "<u4").tobytes()


def _encode(tokenizer_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = word_encoder(tokenizer_file), 0
        file_no = TaskContext.get().partitionId()
        for batch in slices(batches, TEXTS_AT_ONCE):
            ids = [found + _END for found in encoder.encode(batch.column("text"))]
            lengths = np.array([len(found) // 4 for found in ids], np.int64)
            ends = np.cumsum(lengths)
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "file_no": pa.array(np.full(len(ids), file_no, np.int32)),
                "start_in_file": pa.array(before + ends - lengths),
                "n_tokens": pa.array(lengths),
                "tokens": pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], ends)), pa.int32()), values)})
            before += int(lengths.sum())
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str) -> None:
    """Write each document's ids and an end id, in ascending ``doc_id`` order.

    NULL texts are empty and hold the end id only.  Rows whose id is NULL come first; rows of
    equal ids follow each other in the order of their texts.
    """
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                   .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    encoded = ordered.mapInArrow(
        _encode(tokenizer_file),
        "doc_id long, file_no int, start_in_file long, n_tokens long, tokens array<int>")
    (encoded.write.option("orc.bloom.filter.columns", "doc_id")
            .option("orc.row.index.stride", ROWS_PER_INDEX)
            .option("orc.stripe.size", STRIPE_BYTES)
            .option("compression", "zstd").orc(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rows with ``start``, the number of ids in all documents before.

    A filter on ``doc_id`` reaches the files, where it skips stripes and row groups.
    """
    stored = spark.read.orc(folder)
    # One row per file, from two narrow columns.
    sizes = stored.groupBy("file_no").agg(F.sum("n_tokens").alias("n"))
    bases = sizes.selectExpr(
        "file_no", "coalesce(sum(n) OVER (ORDER BY file_no ROWS BETWEEN UNBOUNDED PRECEDING "
                   "AND 1 PRECEDING), 0) AS base")
    return stored.join(F.broadcast(bases), "file_no").select(
        "doc_id", (F.col("base") + F.col("start_in_file")).alias("start"), "n_tokens", "tokens")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column("tokens")
        raw = memoryview(np.ascontiguousarray(tokens.values.to_numpy(), "<i4")).cast("B")
        cuts = (tokens.offsets.to_numpy() * 4).tolist()
        sums = [zlib.crc32(raw[a:b]) for a, b in zip(cuts, cuts[1:])]
        yield pa.record_batch({**{c: batch.column(c) for c in ("doc_id", "start", "n_tokens")},
                               "ids_crc32": pa.array(sums, pa.int64())})


def stored_token_ids(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents into token files, and describe each document as read from them."""
    folder = scratch_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), folder,
                      byte_bpe_file(tokenizer_dir))
    return read_token_files(spark, folder).mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
