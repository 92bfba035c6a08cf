"""Read and write spreadsheet-compatible CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Quotes are escaped by doubling, as spreadsheets expect, so backslashes are literal. An explicit line
# separator prevents the parser from normalizing line breaks inside values.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write one UTF-8 file per partition, each starting with a byte order mark (BOM) and the header.

    Without the BOM, spreadsheets decode Persian text using a legacy encoding. It is prepended to
    the first column name, so the tasks write it and the files need no post-processing.
    """
    first_column = rows.columns[0]
    bom_df = rows.withColumnRenamed(first_column, BYTE_ORDER_MARK + first_column)
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "emptyValue": "",
    }
    bom_df.write.options(**CSV_OPTIONS, **whitespace_options).csv(path)


def read_csv(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """Read files written by `write_csv`. Each file is read in order by a single task; empty strings become null."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(paths)
    )
