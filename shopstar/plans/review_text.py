"""What buyers write in their reviews."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.sources.raw import RawTables

#: A word: a letter, then letters and combining marks of any script.
WORD = r"\p{L}[\p{L}\p{M}]*"
#: All characters up to U+02FF are in composed form already.
MAY_COMPOSE = r"[^\x{0}-\x{2FF}]"


@F.pandas_udf(T.StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Texts in composed form (NFC), which Spark has no function for."""
    return texts.str.normalize("NFC")


def review_words_by_score_from(reviews: DataFrame) -> DataFrame:
    """Per word, the reviews that hold it, their mean score, and how typical it is of low scores.

    ``low_lift`` compares the share of scores 1 and 2 among the word's reviews with that among
    all reviews that have words; above 1 the word marks unhappy buyers.
    """
    written = reviews.where("review_score IS NOT NULL").select(
        "review_score", (F.col("review_score") <= 2).alias("low"),
        F.concat_ws(" ", "review_comment_title", "review_comment_message").alias("text")
    ).where(F.col("text").rlike(r"\p{L}"))
    # Lower case first: some small letters have a composed form that their capitals lack.
    words = F.array_join(F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lower), " ")
    spelled = written.select("review_score", "low", words.alias("words"))
    # Python sees only the texts that may change.
    changed = composed(F.when(F.col("words").rlike(MAY_COMPOSE), F.col("words")))
    counts = (spelled.select("review_score", "low", F.coalesce(changed, "words").alias("words"))
              .select("review_score", "low", F.explode(F.array_distinct(F.split("words", " "))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score"),
                                   F.count_if("low").alias("low_reviews")))
    share = written.agg(F.avg(F.col("low").cast("int"))).first()[0]
    return counts.withColumn("low_lift", F.try_divide(F.col("low_reviews") / F.col("reviews"),
                                                      F.lit(share).cast("double")))


def review_words_by_score(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Words of reviews, with their mean score and their lift among low scores."""
    return review_words_by_score_from(RawTables(spark, raw_dir).reviews)


# Reference SQL (DuckDB) over the raw tables.

REVIEW_WORDS_BY_SCORE_SQL = rf"""
WITH r AS (
  SELECT review_score, list_distinct(list_transform(
           regexp_extract_all(concat_ws(' ', review_comment_title, review_comment_message), '{WORD}'),
           lambda w: nfc_normalize(lower(w)))) AS words
  FROM order_reviews WHERE review_score IS NOT NULL),
a AS (SELECT avg(CAST(review_score <= 2 AS INTEGER)) AS share FROM r WHERE len(words) > 0),
w AS (SELECT review_score, unnest(words) AS word FROM r)
SELECT word, count(*) AS reviews, avg(review_score) AS avg_score,
       count(*) FILTER (WHERE review_score <= 2) AS low_reviews,
       low_reviews / reviews / nullif((SELECT share FROM a), 0) AS low_lift
FROM w GROUP BY word"""
