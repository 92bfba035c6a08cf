"""Ingest JSON Lines extracts of source tables, delivery tool responses and operator requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    from_json,
    get,
    inline,
    isnull,
    length,
    lit,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from hamgam.functions.json_values import END_SENTINEL, build_struct
from hamgam.operators.joins import join_dimension, union_all
from hamgam.session import map_in_parallel
from hamgam.sources.folders import Folder, materialize
from hamgam.sources.merging import add_new_rows, find_changes, merge_changes
from hamgam.sources.schemas import BOOLEAN, SCHEMAS, STRING, get_id_column, build_schema
from hamgam.sources.store import Store
from hamgam.tables import SOURCE_TABLES, names

LOADED_TABLES = [
    *names(SOURCE_TABLES),
    "api_responses",
    "next_responses",
    "lookup_responses",
    "operator_requests",
]
REJECTED_LINE_SCHEMA = build_schema(source_file=STRING, raw_line=STRING)
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def read_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Parse an extract, returning the `source_file`, `raw_line` and typed `row` for each line.

    `row` is null unless the line is a single complete JSON object that matches the table's
    schema and has a non-null id.
    """
    wrapped_json = concat(
        lit('{"values":['), "raw_line", lit(f',{{"{END_SENTINEL}":true}}]}}')
    )
    values_type = ArrayType(
        StructType([*SCHEMAS[table], StructField(END_SENTINEL, BOOLEAN)])
    )
    parsed_line = from_json(
        wrapped_json,
        build_schema(values=values_type, fault=STRING),
        STRICT_JSON_OPTIONS,
    )
    row, sentinel = (get("line.values", index) for index in range(2))
    is_valid = (
        col("line.fault").isNull()
        & sentinel[END_SENTINEL]
        & row[get_id_column(table)].isNotNull()
    )
    return (
        spark.read.text(path)
        .select(
            col("_metadata.file_path").alias("source_file"),
            col("value").alias("raw_line"),
        )
        .withColumn("line", parsed_line)
        .select(
            "source_file",
            "raw_line",
            when(is_valid, row.dropFields(END_SENTINEL)).alias("row"),
        )
    )


def read_quarantine(store: Store, table: str) -> DataFrame:
    return store.dataset(f"quarantine/{table}").read(REJECTED_LINE_SCHEMA)


def load_extract(store: Store, table: str, path: str) -> None:
    """Idempotently load an extract's valid rows into the table and its malformed lines into `quarantine/`.

    Source rows are upserted: an existing row takes the extract's values and keeps its sync state.
    """
    # Parse once for both writes, keeping the raw text only for rejected lines.
    quarantine_columns = (
        when(col("row").isNull(), col(name)).alias(name)
        for name in REJECTED_LINE_SCHEMA.names
    )
    parsed_df = materialize(
        read_extract(store.spark, path, table).select("row.*", *quarantine_columns)
    )
    is_rejected = col("raw_line").isNotNull()
    if table in names(SOURCE_TABLES) and store.table_paths(table):
        merge_changes(
            store,
            table,
            find_changes(
                store, table, parsed_df.filter(~is_rejected).dropDuplicates(["idd"])
            ),
        )
    else:
        add_new_rows(store, table, parsed_df.filter(~is_rejected))
    rejected_df = parsed_df.filter(is_rejected).select(*REJECTED_LINE_SCHEMA.names)
    new_rejected_df = join_dimension(
        rejected_df,
        read_quarantine(store, table).distinct(),
        REJECTED_LINE_SCHEMA.names,
        "left_anti",
    )
    store.dataset(f"quarantine/{table}").append(new_rejected_df)


def profile_columns(store: Store, table: str) -> DataFrame:
    """Compute control totals for source reconciliation: each column's null count and, for strings, total length."""

    def build_column_stats(column: str, is_string: bool) -> Column:
        text_length = (
            coalesce(F.sum(length(column)), lit(0))
            if is_string
            else lit(None).cast("bigint")
        )
        return build_struct(
            {
                "column_name": column,
                "null_values": count_if(isnull(column)),
                "text_length": text_length,
            }
        )

    column_stats = array(
        *(
            build_column_stats(field.name, field.dataType == STRING)
            for field in SCHEMAS[table]
        )
    )
    rejected_count = read_quarantine(store, table).agg(count("*")).scalar()
    return (
        store.table(table)
        .agg(count("*").alias("loaded_rows"), column_stats.alias("columns"))
        .select("loaded_rows", inline("columns"))
        .withColumns({"source_table": lit(table), "rejected_rows": rejected_count})
        .select(
            "source_table",
            "column_name",
            "loaded_rows",
            "rejected_rows",
            "null_values",
            "text_length",
        )
    )


def load_extracts(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    extract_dir: str,
) -> DataFrame:
    """Load `<extract_dir>/<table>/` for each table that has an extract and return the tables' control totals."""
    store = Store(spark, data_dir, state_dir)
    extract_folder = Folder(spark, extract_dir)
    available_tables = [
        table for table in LOADED_TABLES if (extract_folder / table).exists()
    ]
    if not available_tables:
        raise FileNotFoundError(f"No extracts in {extract_folder.path}")

    def load_and_profile(table: str) -> DataFrame:
        load_extract(store, table, (extract_folder / table).path)
        return profile_columns(store, table)

    return union_all(map_in_parallel(spark, load_and_profile, available_tables))
