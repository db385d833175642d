"""Remove passages that an earlier document already holds, byte for byte.

A passage is repeated if it is covered by strings of ``width`` bytes that also start in a
document with a smaller ``doc_id``.  The work is dealt out so that equal strings meet:

1. Every string of ``width`` bytes has an anchor, the ``ANCHOR`` bytes in it with the smallest
   hash.  Equal strings have equal anchors, and neighbouring strings mostly share one.
2. Anchors that occur in one document only are set aside; no repeated string holds them.
   Each group of documents reports an anchor once, however many of its documents hold it.
   Where very many documents hold one, its strings are dealt out singly, by their own bytes, and
   each group sends a string once, for its smallest document; the group's others repeat it.
3. The pieces of text around the remaining anchors are dealt out by anchor.  Each task sorts
   the suffixes of all its pieces column by column from the end, a radix sort.  Neighbours in
   that order whose first ``width`` bytes are equal are the repeated strings.
4. The repeated ranges return to their documents and are cut out.

Between steps, rows travel packed: one binary value holds what a task has for another one.
Texts travel compressed, each on its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.llm.batches import row_key, run_starts, slices

WIDTH = 50
ANCHOR = 16
#: Text per group of documents and per bucket of anchors, in bytes.
GROUP_BYTES = 8 << 20
#: Strings around anchors that occur more often than this are dealt out singly.
MOST_HOLDERS = 2000

_SEEN = np.dtype([("anchor", "<u8"), ("doc", "<i8"), ("several", "u1"), ("holders", "<i4"), ("group", "<i4")])
_SHARED = np.dtype([("anchor", "<u8"), ("crowded", "u1")])
_RANGE = np.dtype([("key", "<i8"), ("start", "<i4"), ("end", "<i4")])
_PACKED = "part int, packed binary"
#: ``home`` is the group of documents that finished ranges belong to, NULL for pieces.
_PIECES = "part int, packed binary, home int"


def _anchors(data: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Anchor hashes (48 bits) of a text, their positions, and the first and last string that each serves."""
    hashes, span = data.astype(np.uint64) + np.uint64(1), 1
    while span < ANCHOR:
        hashes = (hashes[:-span] * np.uint64(0x9E3779B97F4A7C15)) ^ hashes[span:]
        hashes ^= hashes >> np.uint64(31)
        span *= 2
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    # Half the hash above the position: the smallest is the leftmost of equal ones.
    lowest = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    count, span = width - ANCHOR + 1, 1
    while span * 2 <= count:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    if span < count:
        lowest = np.minimum(lowest[: span - count], lowest[count - span :])
    first = run_starts(lowest)
    last = np.append(first[1:], len(lowest)) - 1
    place = (lowest[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return (hashes[place] ^ (hashes[place] >> np.uint64(29))) >> np.uint64(16), place, first, last


def _pack(parts: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    """One output row per part, holding that part's ``rows`` compressed.

    Fields, and the bytes of long numbers by their place, stand together, so that their
    common parts take no room.
    """
    from zstandard import ZstdCompressor

    compress = ZstdCompressor(level=5).compress
    order = np.argsort(parts, kind="stable")
    parts = parts[order]
    starts = run_starts(parts)
    fields = [rows[name][order] for name in rows.dtype.names]
    packed = []
    for a, b in zip(starts.tolist(), np.append(starts[1:], len(parts)).tolist()):
        chosen = (np.ascontiguousarray(field[a:b]) for field in fields)
        packed.append(compress(b"".join(
            field.tobytes() if field.itemsize == 1 else field.view(np.uint8).reshape(b - a, -1).T.tobytes()
            for field in chosen)))
    return pa.record_batch({"part": pa.array(parts[starts].astype(np.int32)),
                            "packed": pa.array(packed, pa.binary())})


def _unpack(column: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    from zstandard import ZstdDecompressor

    packed = [ZstdDecompressor().decompress(value) for value in column.to_pylist()]
    rows = np.empty(sum(map(len, packed)) // kind.itemsize, kind)
    done = 0
    for value in packed:
        count, at = len(value) // kind.itemsize, 0
        for name in kind.names:
            field = rows[name][done : done + count]
            found = np.frombuffer(value, np.uint8, field.nbytes, at)
            if field.itemsize == 1:
                field[...] = found.reshape(field.shape)
            else:
                field[...] = np.ascontiguousarray(found.reshape(-1, count).T).view(field.dtype)[:, 0]
            at += field.nbytes
        done += count
    return rows


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from zstandard import ZstdCompressor

    compress = ZstdCompressor(level=3).compress
    for batch in slices(batches):
        at = batch.schema.get_field_index("data")
        yield batch.set_column(at, "data", pa.array(map(compress, batch.column(at).to_pylist()), pa.binary()))


def _with_texts(documents: pa.Table) -> pa.Table:
    """Documents with their texts as :func:`_compress_texts` got them."""
    from zstandard import ZstdDecompressor

    at = documents.schema.get_field_index("data")
    texts = map(ZstdDecompressor().decompress, documents.column(at).to_pylist())
    return documents.set_column(at, "data", pa.array(texts, pa.binary()))


def _part(anchors: np.ndarray, parts: int) -> np.ndarray:
    return (anchors >> np.uint64(8)) % np.uint64(parts)


def _keyed(documents: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, int, np.ndarray]]:
    """(doc_id, row key, bytes) of the rows that can share a string with another."""
    for doc, key, data in zip(*(documents.column(c).to_pylist() for c in ("doc_id", "key", "data"))):
        if doc is not None:
            yield doc, key, np.frombuffer(data, np.uint8)


def _rows_of(sorted_keys: np.ndarray, key: int) -> tuple[int, int]:
    return (int(np.searchsorted(sorted_keys, key, "left")),
            int(np.searchsorted(sorted_keys, key, "right")))


def _emit_anchors(width: int, parts: int):
    """Each anchor of a group of documents once, with its smallest document."""
    def run(documents: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for doc, _, data in _keyed(documents):
            if len(data) >= width:
                anchors = _anchors(data, width)[0]
                found.append((anchors, np.full(len(anchors), doc)))
        anchors, docs = map(np.concatenate, zip(*found))
        if not len(anchors):
            return pa.Table.from_batches([_pack(np.zeros(0, np.int64), np.zeros(0, _SEEN))])
        order = np.argsort(anchors, kind="stable")
        starts = run_starts(anchors[order])
        rows = np.empty(len(starts), _SEEN)
        rows["anchor"], rows["doc"] = anchors[order[starts]], np.minimum.reduceat(docs[order], starts)
        rows["several"] = np.maximum.reduceat(docs[order], starts) > rows["doc"]
        rows["holders"] = np.diff(np.append(starts, len(order)))
        rows["group"] = documents.column("part")[0].as_py()
        # In the order of the documents, equal ids stand together and pack well.
        rows = rows[np.argsort(order[starts])]
        return pa.Table.from_batches([_pack(_part(rows["anchor"], parts), rows)])
    return run


def _shared_anchors(most_holders: int):
    """Anchors that several documents hold, returned to the documents' groups."""
    def run(group: pa.Table) -> pa.Table:
        seen = _unpack(group.column("packed"), _SEEN)
        seen = seen[np.argsort(seen["anchor"])]
        if not len(seen):
            return pa.Table.from_batches([_pack(np.zeros(0, np.int64), np.zeros(0, _SHARED))])
        starts = run_starts(seen["anchor"])
        sizes = np.diff(np.append(starts, len(seen)))
        docs = seen["doc"]
        several = ((np.maximum.reduceat(docs, starts) > np.minimum.reduceat(docs, starts))
                   | (np.maximum.reduceat(seen["several"], starts) > 0))
        crowded = np.add.reduceat(seen["holders"].astype(np.int64), starts) > most_holders
        rows = np.empty(len(seen), _SHARED)
        rows["anchor"], rows["crowded"] = seen["anchor"], np.repeat(crowded, sizes)
        chosen = np.repeat(several, sizes)
        return pa.Table.from_batches([_pack(seen["group"][chosen], rows[chosen])])
    return run


def _piece_type(width: int) -> np.dtype:
    reach = width - ANCHOR
    return np.dtype([("doc", "<i8"), ("key", "<i8"), ("place", "<i4"),
                     ("first", "u1"), ("last", "u1"), ("bytes", "u1", (2 * reach + ANCHOR,))])


def _single_strings(pieces: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of one string each, once per distinct string, with hashes to deal them out by.

    They stand for the smallest document with the string.  The third result holds the ranges
    of the other documents, which repeat it.
    """
    hashes, singles, ranges = [], [], []
    reach = width - ANCHOR
    factors = np.random.default_rng(0).integers(1, 1 << 63, width, np.uint64) | np.uint64(1)
    for column in range(reach + 1):
        rows = pieces[(pieces["first"] <= column) & (column <= pieces["last"])]
        if not len(rows):
            continue
        strings = rows["bytes"][:, column : column + width]
        hashed = np.full(len(rows), column, np.uint64)
        for at, factor in enumerate(factors):
            hashed += (strings[:, at] + np.uint64(1)) * factor
        hashed ^= hashed >> np.uint64(32)
        order = np.lexsort((rows["doc"], hashed))
        rows, strings, hashed = rows[order], strings[order], hashed[order]
        new = np.flatnonzero(np.concatenate(([True], (strings[1:] != strings[:-1]).any(axis=1))))
        repeats = rows["doc"] > np.repeat(rows["doc"][new], np.diff(np.append(new, len(rows))))
        again = np.empty(np.count_nonzero(repeats), _RANGE)
        again["key"] = rows["key"][repeats]
        again["start"] = rows["place"][repeats] - reach + column
        again["end"] = again["start"] + width
        ranges.append(again)
        single = rows[~repeats]
        single["first"] = single["last"] = column
        single["bytes"][:, :column] = 0
        single["bytes"][:, column + width :] = 0
        singles.append(single)
        hashes.append(hashed[~repeats])
    return np.concatenate(hashes), np.concatenate(singles), _joined(np.concatenate(ranges))


def _joined(ranges: np.ndarray) -> np.ndarray:
    """Ranges of equal length, those that touch or overlap in one row made one."""
    if not len(ranges):
        return ranges
    ranges = ranges[np.lexsort((ranges["start"], ranges["key"]))]
    apart = (ranges["key"][1:] != ranges["key"][:-1]) | (ranges["start"][1:] > ranges["end"][:-1])
    joined = ranges[np.concatenate(([True], apart))]
    joined["end"] = ranges["end"][np.concatenate((apart, [True]))]
    return joined


def _cut_pieces(width: int, parts: int):
    """The text around each shared anchor, dealt out by anchor or, where crowded, by string."""
    kind, reach = _piece_type(width), width - ANCHOR

    def run(documents: pa.Table, anchors_of: pa.Table) -> pa.Table:
        shared = _unpack(anchors_of.column("packed"), _SHARED)
        shared = shared[np.argsort(shared["anchor"])]
        found = [(np.zeros(0, np.uint64), np.zeros(0, bool), np.zeros(0, kind))]
        for doc, key, data in _keyed(documents):
            if len(data) < width or not len(shared):
                continue
            anchors, at, first, last = _anchors(data, width)
            near = np.minimum(np.searchsorted(shared["anchor"], anchors), len(shared) - 1)
            chosen = shared["anchor"][near] == anchors
            anchors, at, first, last, near = (x[chosen] for x in (anchors, at, first, last, near))
            if not len(at):
                continue
            rows = np.empty(len(at), kind)
            rows["doc"], rows["key"], rows["place"] = doc, key, at
            rows["first"], rows["last"] = first - at + reach, last - at + reach
            padded = np.concatenate((np.zeros(reach, np.uint8), data, np.zeros(reach, np.uint8)))
            rows["bytes"] = np.lib.stride_tricks.sliding_window_view(padded, 2 * reach + ANCHOR)[at]
            columns = np.arange(2 * reach + ANCHOR)
            outside = (columns < rows["first"][:, None]) | (columns >= rows["last"][:, None] + width)
            rows["bytes"][outside] = 0
            found.append((anchors, shared["crowded"][near] > 0, rows))
        dealt, crowded, rows = map(np.concatenate, zip(*found))
        ranges = np.zeros(0, _RANGE)
        if crowded.any():
            hashes, singles, ranges = _single_strings(rows[crowded], width)
            dealt, rows = np.append(dealt[~crowded], hashes), np.append(rows[~crowded], singles)
        packed = [_pack(_part(dealt, parts), rows)]
        homes = [pa.nulls(packed[0].num_rows, pa.int32())]
        if len(ranges):
            home = documents.column("part")[0].as_py()
            packed.append(_pack(np.full(len(ranges), home), ranges))
            homes.append(pa.array([home], pa.int32()))
        return pa.Table.from_batches(packed).append_column("home", pa.chunked_array(homes))
    return run


def repeated_strings(pieces: np.ndarray, width: int) -> np.ndarray:
    """For each piece and each string start in it, whether a smaller document has the string.

    Pieces are aligned on their anchors, and equal strings hold equal anchors, so only
    suffixes that start in the same column need comparing.
    """
    text = np.ascontiguousarray(pieces["bytes"].T)
    starts = width - ANCHOR + 1
    repeated = np.zeros((len(pieces), starts), bool)
    order = np.arange(len(pieces))
    for column in range(len(text) - 1, -1, -1):
        order = order[np.argsort(text[column][order], kind="stable")]
        if column >= starts:
            continue
        rows = order[(pieces["first"][order] <= column) & (column <= pieces["last"][order])]
        if len(rows) < 2:
            continue
        strings = pieces["bytes"][rows, column : column + width]
        new = np.flatnonzero(np.concatenate(([True], (strings[1:] != strings[:-1]).any(axis=1))))
        docs = pieces["doc"][rows]
        smallest = np.repeat(np.minimum.reduceat(docs, new), np.diff(np.append(new, len(rows))))
        repeated[rows, column] = docs > smallest
    return repeated


def _repeated_ranges(width: int, parts: int):
    kind, reach = _piece_type(width), width - ANCHOR

    def run(group: pa.Table) -> pa.Table:
        finished = group.filter(group.column("home").is_valid())
        pieces = _unpack(group.filter(group.column("home").is_null()).column("packed"), kind)
        repeated = np.pad(repeated_strings(pieces, width), ((0, 0), (1, 1)))
        rows, begin = np.nonzero(repeated[:, 1:] & ~repeated[:, :-1])
        _, end = np.nonzero(repeated[:, :-1] & ~repeated[:, 1:])
        ranges = np.empty(len(rows), _RANGE)
        ranges["key"] = pieces["key"][rows]
        ranges["start"] = pieces["place"][rows] - reach + begin
        ranges["end"] = pieces["place"][rows] - reach + end - 1 + width
        return pa.concat_tables([
            pa.Table.from_batches([_pack(ranges["key"] % parts, ranges)]),
            pa.table({"part": finished.column("home"), "packed": finished.column("packed")})])
    return run


def _remove_ranges(documents: pa.Table, ranges: pa.Table) -> pa.Table:
    found = _unpack(ranges.column("packed"), _RANGE)
    found = found[np.lexsort((found["start"], found["key"]))]
    out = {name: [] for name in ("n_bytes", "n_removed", "n_spans", "kept")}
    for key, data in zip(documents.column("key").to_pylist(), documents.column("data").to_pylist()):
        low, high = _rows_of(found["key"], key)
        kept, done, spans = [], 0, 0
        if low < high:
            starts = found["start"][low:high]
            reached = np.maximum.accumulate(found["end"][low:high])
            new = np.concatenate(([True], starts[1:] > reached[:-1]))
            for start, end in zip(starts[new].tolist(), reached[np.append(new[1:], True)].tolist()):
                kept.append(data[done:start])
                done, spans = end, spans + 1
        kept = b"".join([*kept, data[done:]])
        for name, value in zip(out, (len(data), len(data) - len(kept), spans, kept)):
            out[name].append(value)
    return pa.table({
        **{name: documents.column(name) for name in ("doc_id", "key", "others")},
        **{name: pa.array(out[name], pa.int64()) for name in ("n_bytes", "n_removed", "n_spans")},
        "kept": pa.array(out["kept"], pa.binary())})


def remove_repeats(docs: DataFrame, width: int = WIDTH, most_holders: int = MOST_HOLDERS) -> DataFrame:
    """Each document without the bytes that a document with a smaller id already has.

    Returns ``doc_id``, ``key`` (a hash of id and text, to match rows whose id repeats),
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the other
    bytes).  ``width`` is from 24 to 135.  A NULL text is empty.  Rows with equal ids never remove
    from each other, and rows whose id is NULL stay whole and remove nothing.  ``doc_id`` is an
    integer.  ``others`` holds the row's columns besides ``text``, as they were.
    """
    data = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("key"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("data"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others"))
    size = data.agg(F.sum(F.length("data"))).first()[0] or 0
    parts = int(size // GROUP_BYTES) + 1
    anchor_parts = parts // 4 + 1
    grouped = (data.mapInArrow(_compress_texts, data.schema)
                   .withColumn("part", F.pmod("key", F.lit(parts)).cast("int")).groupBy("part"))
    emit_anchors, cut_pieces = _emit_anchors(width, anchor_parts), _cut_pieces(width, parts)

    def anchors(documents: pa.Table) -> pa.Table:
        return emit_anchors(_with_texts(documents))

    def pieces_of(documents: pa.Table, anchors_of: pa.Table) -> pa.Table:
        return cut_pieces(_with_texts(documents), anchors_of)

    def without_ranges(documents: pa.Table, ranges: pa.Table) -> pa.Table:
        return _remove_ranges(_with_texts(documents), ranges)

    shared = (grouped.applyInArrow(anchors, _PACKED)
                     .groupBy("part").applyInArrow(_shared_anchors(most_holders), _PACKED))
    pieces = grouped.cogroup(shared.groupBy("part")).applyInArrow(pieces_of, _PIECES)
    ranges = pieces.groupBy("part").applyInArrow(_repeated_ranges(width, parts), _PACKED)
    return grouped.cogroup(ranges.groupBy("part")).applyInArrow(
        without_ranges,
        T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("key", T.LongType()),
                      data.schema["others"],
                      *[T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")],
                      T.StructField("kept", T.BinaryType())]))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are cut out."""
    cleaned = remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans",
                          F.sha2("kept", 256).alias("kept_sha256"))
