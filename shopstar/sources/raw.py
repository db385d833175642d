"""Read the raw marketplace tables with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.schemas import RAW_SCHEMAS, RAW_TABLE_NAMES
from shopstar.sources.csv_io import read_csv_table


def raw_path(raw_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{raw_dir.rstrip('/')}/{name}.{fmt}"


def read_raw_table(spark: SparkSession, raw_dir: str, name: str, fmt: str = "parquet",
                   with_position: bool = False) -> DataFrame:
    """One raw table read with its declared schema, columns matched by name.

    ``with_position`` adds ``_file`` and ``_row``: the source file and the row's position in
    it, so "first in table order" can be decided without a single-task scan.
    """
    schema = RAW_SCHEMAS[name]
    path = raw_path(raw_dir, name, fmt)
    if fmt == "csv":
        return read_csv_table(spark, path, schema, with_position)
    df = spark.read.schema(schema).parquet(path)
    if with_position:
        df = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_row"))
    return df


@dataclass
class RawTables:
    """Lazy handles on the raw tables of one folder."""

    spark: SparkSession
    raw_dir: str
    fmt: str = "parquet"
    _frames: dict = field(default_factory=dict, repr=False)

    def table(self, role: str, with_position: bool = False) -> DataFrame:
        """The table's DataFrame; one handle per table and variant is reused."""
        key = (role, with_position)
        if key not in self._frames:
            self._frames[key] = read_raw_table(self.spark, self.raw_dir, RAW_TABLE_NAMES[role],
                                               self.fmt, with_position)
        return self._frames[key]

    @property
    def orders(self) -> DataFrame:
        return self.table("orders")

    @property
    def items(self) -> DataFrame:
        return self.table("items")

    @property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @property
    def reviews(self) -> DataFrame:
        return self.table("reviews")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @property
    def geolocation(self) -> DataFrame:
        return self.table("geolocation")


CATALOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("present", T.BooleanType(), False),
    T.StructField("row_count", T.LongType(), False),
    T.StructField("column_count", T.IntegerType(), False),
])


def raw_catalog_scan(spark: SparkSession, raw_dir: str, fmt: str = "parquet",
                     names: list[str] | None = None) -> DataFrame:
    """Per raw table: whether it was found, its rows (repeats included) and columns read.

    A missing table is reported with zero rows and columns instead of failing the job.  The
    counts of the present tables come from one distributed aggregation over their union.
    """
    names = names or list(RAW_SCHEMAS)
    counted: list[DataFrame] = []
    missing: list[str] = []
    for name in names:
        try:
            df = read_raw_table(spark, raw_dir, name, fmt)
            df.schema  # resolve the path now so a missing file is caught here
        except AnalysisException:
            missing.append(name)
            continue
        counted.append(df.select(F.lit(name).alias("table_name"))
                         .groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
                         .select("table_name", F.lit(True).alias("present"), "row_count",
                                 F.lit(len(df.columns)).alias("column_count")))
    absent = spark.createDataFrame([(n, False, 0, 0) for n in missing], CATALOG_SCHEMA)
    result = absent
    for part in counted:
        result = result.unionByName(part)
    # Tables with zero rows produce no group; report them as present and empty.
    present = spark.createDataFrame(
        [(n, True, 0, len(RAW_SCHEMAS[n].fields)) for n in names if n not in missing],
        CATALOG_SCHEMA)
    result = (present.join(result.where("present"), "table_name", "left_anti")
                     .unionByName(result))
    return result.select(F.col("table_name"), F.col("present"),
                         F.col("row_count").cast("long"), F.col("column_count").cast("int"))


#: Reference SQL (DuckDB) for the catalog scan when every raw table is present.
RAW_CATALOG_SCAN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, true AS present, count(*) AS row_count,"
    f" CAST({len(schema.fields)} AS INTEGER) AS column_count FROM {name}"
    for name, schema in RAW_SCHEMAS.items())
