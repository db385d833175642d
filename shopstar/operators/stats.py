"""Exact medians computed from value histograms, distributed end to end."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.operators.ranking import log_bucket, number_rows


def grouped_medians(hist: DataFrame, groups: Sequence[str], value: str, count: str) -> DataFrame:
    """Rows, sum and exact median of each group, given how often each of its values occurs.

    ``groups`` has few values, such as months.  The values are numbered over all tasks, so none
    holds all values of a group.
    """
    ranked = number_rows(hist, [value], partition_by=groups, running={"_upto": count}, few_groups=True)
    totals = ranked.groupBy(*groups).agg(F.sum(count).alias("rows"), F.sum(F.col(value) * F.col(count)).alias("total"))
    low, high = F.floor((F.col("rows") + 1) / 2), F.floor(F.col("rows") / 2) + 1
    before = F.col("_upto") - F.col(count)
    middle = [F.when((before < place) & (place <= F.col("_upto")), F.col(value)) for place in (low, high)]
    return (ranked.join(F.broadcast(totals), list(groups))
                  .groupBy(*groups, "rows", "total").agg(((F.max(middle[0]) + F.max(middle[1])) / 2).alias("median")))


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact, interpolating median of each column (mean of the two middle values).

    Values are reduced to a histogram (value, count) by a distributed aggregation, then
    cumulative counts over the ordered histogram locate the middle positions.  No task holds
    more than one log-scale range of distinct values.  Returns one number per column
    (``None`` when the column has no value).
    """
    measures = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                         for c in columns])
    values = (df.select(F.explode(measures).alias("m")).select("m.*")
                .where(F.col("value").isNotNull() & ~F.isnan("value")))
    hist = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("cnt"))
    # The histogram holds distinct values only; a log-scale bucket keeps it ordered and
    # splits it without sampling.
    ranked = number_rows(hist, ["value"], partition_by=["measure"], running={"cum": "cnt"},
                         bucket=f"struct(measure, {log_bucket('value')})")
    totals = ranked.groupBy("measure").agg(F.max("cum").alias("n"))
    low_k = F.floor((F.col("n") + 1) / 2)
    high_k = F.floor(F.col("n") / 2) + 1
    first_pos = F.col("cum") - F.col("cnt") + 1
    picks = (ranked.join(totals, "measure")
                   .withColumn("has_low", (first_pos <= low_k) & (low_k <= F.col("cum")))
                   .withColumn("has_high", (first_pos <= high_k) & (high_k <= F.col("cum")))
                   .where("has_low or has_high")
                   .groupBy("measure")
                   .agg(((F.max(F.when(F.col("has_low"), F.col("value")))
                          + F.max(F.when(F.col("has_high"), F.col("value")))) / 2).alias("median")))
    found = {row["measure"]: row["median"] for row in picks.collect()}
    return {c: found.get(c) for c in columns}
