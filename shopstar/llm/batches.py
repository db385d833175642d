"""Small helpers for functions that run on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ROWS_AT_ONCE = 500


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that word lists of few texts are held at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """A text column with NULL as the empty text."""
    return [text or "" for text in batch.column(column).to_pylist()]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Positions where a new run of equal values begins."""
    if not len(values):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))


def row_key() -> Column:
    """A hash of ``doc_id`` and ``text`` that tells rows apart whose id is NULL or repeats."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary"))
