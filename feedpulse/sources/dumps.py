"""Read and write dumps: directories of UTF-8 text files with one raw message per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, monotonically_increasing_id, when

from feedpulse.sources import files

_LINE_SCHEMA = "message string"
_BYTE_ORDER_MARK = "\ufeff"

# Number of low bits that `monotonically_increasing_id` uses for the row number in a partition.
ROW_NUMBER_BITS = 33


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump as one unparsed `message` per line, including blank lines."""
    return files.read_files(spark, path, _LINE_SCHEMA, "text")


def stream_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump as a stream that also picks up files added later."""
    return files.stream_files(spark, path, _LINE_SCHEMA, "text")


def write_dump(df: DataFrame, column: str, path: str) -> None:
    """Write the lines in `column` as a dump that round-trips through `read_dump`."""
    line = col(column)
    # Readers strip a file's leading BOM, so add a second one if the first line starts with a BOM.
    is_first_line = col("row_number") % (1 << ROW_NUMBER_BITS) == 0
    needs_extra_bom = is_first_line & line.startswith(_BYTE_ORDER_MARK)
    escaped_line = when(needs_extra_bom, concat(lit(_BYTE_ORDER_MARK), line)).otherwise(
        line
    )
    numbered_df = df.select(line, monotonically_increasing_id().alias("row_number"))
    files.write_if_absent(
        numbered_df.select(escaped_line.alias("message")), path, "text"
    )
