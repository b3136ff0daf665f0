"""Reading and writing CSV exports, and reading raw text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwise.operators.ranking import number_rows
from reelwise.sources.folders import Folder


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory, preserving full double precision."""
    Folder(df.sparkSession, path).create(df.write.option("header", True).csv)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files, failing on any header or value that does not match ``schema``."""
    return spark.read.csv(
        path, schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as ``(line_id, file_name, line_text)``, numbered by file path, then position."""
    lines_df = spark.read.text(path, recursiveFileLookup=True).select(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    numbered_df = number_rows(
        lines_df, [], ["file_path", "file_block_start", "position"], "line_id"
    )
    return numbered_df.select("line_id", "file_name", "line_text")
