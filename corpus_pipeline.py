"""Prepare a text corpus for training: from raw documents to packed token sequences.

Each stage takes (spark, documents, folder of tables) and returns what the next one works on.
``run`` stores every stage's documents as Parquet in the shared scratch folder, so a lost
executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.batches import row_key
from shopstar.llm.decontaminate import without_benchmark_text
from shopstar.llm.encoding import byte_bpe_file
from shopstar.llm.language import held_out, learn_languages, with_main_language
from shopstar.llm.packing import pack_documents
from shopstar.llm.simhash import near_duplicates
from shopstar.llm.suffix_dedup import remove_repeats
from shopstar.session import scratch_folder

#: Share of a document's letters that its language must have.
LEAST_LANGUAGE_SHARE = 0.5

#: Names of columns that stages add for a while; no document column may have them.
_KEY, _TEXT, _ROWS = "_row_key", "_text_is_null", "_rows_alike"


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(_KEY, row_key())


def _texts(docs: DataFrame) -> DataFrame:
    """Texts named by their row key, for operators whose result is joined back to the rows."""
    return docs.select(row_key().alias("doc_id"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without letters or without a main language.

    The model learns from two thirds of the documents' labels; where there are none, all stay.
    """
    model = learn_languages(docs.where(~held_out()))
    return with_main_language(docs, model, LEAST_LANGUAGE_SHARE) if model.languages else docs


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = near_duplicates(_texts(docs)).groupBy(F.col("doc_id").alias(_KEY)).agg(
        F.first("component_id").alias("component_id"), F.count(F.lit(1)).alias(_ROWS))
    members = _keyed(docs).select(_KEY, "doc_id").distinct().join(groups, _KEY)
    first = F.struct(F.col("doc_id").isNull(), "doc_id", _KEY)
    kept = (members.groupBy("component_id")
                   .agg(F.min_by(F.struct(_KEY, _ROWS), first).alias("kept")).select("kept.*"))
    # Most documents stay as they are.  The others are stored (0 rows stay of a copy), so that their
    # size is known and the texts need not be shuffled to meet them.
    folder = scratch_folder(spark, "copies")
    (members.select(_KEY).join(kept, _KEY, "left").select(_KEY, F.coalesce(_ROWS, F.lit(0)).alias(_ROWS))
            .where(F.col(_ROWS) != 1).write.parquet(folder))
    copies = spark.read.parquet(folder)
    # Only rows that repeat in full share a key.
    repeated = _keyed(docs).join(copies.where(F.col(_ROWS) > 1), _KEY, "left_semi").dropDuplicates([_KEY])
    return (_keyed(docs).join(copies, _KEY, "left_anti").select(*docs.columns)
                        .union(repeated.select(*docs.columns)))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that earlier documents hold; documents that lose all their text go.

    Characters of which only a part was repeated go too.  ``n_chars`` follows the new text.
    """
    cleaned = remove_repeats(docs.withColumn(_TEXT, F.when(F.col("text").isNull(), F.lit(True))))
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    text = F.when(F.col("n_removed") > 0, text).otherwise(F.col("kept").cast("string"))
    text = F.when(F.col(f"others.{_TEXT}"), None).otherwise(text)
    columns = {c: F.col(f"others.`{c}`") for c in docs.columns if c != "text"} | {"text": text}
    if "n_chars" in columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length(text)).otherwise(columns["n_chars"])
        columns["n_chars"] = n_chars.cast(docs.schema["n_chars"].dataType)
    return (cleaned.where("n_bytes = 0 OR n_removed < n_bytes")
                   .select(*[columns[c].alias(c) for c in docs.columns]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without_benchmark_text(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the remaining documents into sequences of at most 1024 tokens."""
    return pack_documents(docs, byte_bpe_file())


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of a folder of tables; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stored = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
