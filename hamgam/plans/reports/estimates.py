"""Low-cost approximate aggregations based on mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from hamgam.functions.text import null_if_empty
from hamgam.operators.duplicates import IDENTIFIERS
from hamgam.plans.work import union_tables
from hamgam.sources.datasets import Dataset
from hamgam.sources.store import Store
from hamgam.tables import PENDING

# 2**14 registers: a standard error of 0.8% in 8 KB.
SKETCH_PRECISION = 14

CALL_TIMEOUT_MS = 90_000
QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# The count error is below 0.05% of the rows, so this threshold reliably separates 1% from 0.5%.
MIN_FREQUENT_SHARE = 0.0075
MAX_TRACKED_VALUES = 10_000


def build_group_sketches(rows: DataFrame) -> DataFrame:
    """Aggregate unioned rows by table and status into an exact count and a HyperLogLog sketch of group keys."""
    key_hash = when(col("group_key").isNotNull(), xxhash64("group_key"))
    return rows.groupBy(
        "source_table", coalesce("fetch_status", lit(PENDING)).alias("sync_status")
    ).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(key_hash, SKETCH_PRECISION).alias("groups"),
    )


def estimate_totals(sketches: DataFrame) -> DataFrame:
    """Merge sketches from `build_group_sketches` into one row per table and status, plus a total per table."""
    is_total = grouping("sync_status") == 1
    return (
        sketches.groupingSets(
            [["source_table", "sync_status"], ["source_table"]],
            "source_table",
            "sync_status",
        )
        .agg(
            is_total.alias("is_total"),
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("groups")).alias("approx_groups"),
        )
        .fillna("ALL", ["sync_status"])
    )


def get_sketch_dataset(store: Store) -> Dataset:
    return store.dataset("sketches/dashboard")


def add_to_dashboard(
    store: Store, new_rows: DataFrame, tag: str | None = None
) -> DataFrame:
    """Append sketches of new unioned rows and return the updated totals, without rescanning earlier rows."""
    new_sketches = get_sketch_dataset(store).append(build_group_sketches(new_rows), tag)
    return estimate_totals(get_sketch_dataset(store).read(new_sketches.schema))


def approx_dashboard_totals(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Count rows and estimate distinct records per table and status, in one scan and without shuffling keys.

    The sketches are stored so that `add_to_dashboard` can update them incrementally.
    """
    store = Store(spark, data_dir, state_dir)
    return estimate_totals(
        get_sketch_dataset(store).replace(
            build_group_sketches(union_tables(store, ["fetch_status"]))
        )
    )


def approx_api_latency(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Estimate median and tail CRM latency, and count timeouts, per table and call type."""
    group_columns = ["source_table", "call_type"]
    timed_responses = (
        Store(spark, data_dir, state_dir)
        .table("api_responses")
        .filter(col("elapsed_ms").isNotNull())
    )
    summary = (
        timed_responses.select("response_id", *group_columns, "elapsed_ms")
        .distinct()
        .groupBy(*group_columns)
        .agg(
            count("*").alias("calls"),
            count_if(col("elapsed_ms") >= CALL_TIMEOUT_MS).alias("at_timeout"),
            percentile_approx(
                "elapsed_ms", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    return summary.withColumns(
        {name: col("quantiles")[i] for i, name in enumerate(QUANTILES)}
    ).drop("quantiles")


def frequent_contact_values(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """The mobile numbers and national codes on about 1% of the filled rows or more: placeholders, not people.

    Duplicate marking would skip everyone who shares one. A frequent-items sketch finds them in
    one scan, without shuffling the values.
    """
    field_values = (
        struct(lit(name).alias("field_name"), null_if_empty(name).alias("value"))
        for name in IDENTIFIERS
    )
    most_frequent = call_function(
        "approx_top_k",
        "value",
        lit(int(1 / MIN_FREQUENT_SHARE) + 1),
        lit(MAX_TRACKED_VALUES),
    )
    return (
        Store(spark, data_dir, state_dir)
        .table("memberships")
        .select(inline(array(*field_values)))
        .dropna()
        .groupBy("field_name")
        .agg(count("*").alias("filled_rows"), most_frequent.alias("values"))
        .select(
            "field_name",
            inline("values").alias("field_value", "approx_rows"),
            "filled_rows",
        )
        .filter(col("approx_rows") >= col("filled_rows") * MIN_FREQUENT_SHARE)
    )
