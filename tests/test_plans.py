"""Tests that inspect Spark physical plans to verify that jobs stay distributed."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    md5,
    spark_partition_id,
    when,
)

from hamgam.cli import discover_jobs
from hamgam.expected import find_sql_files
from hamgam.operators.dependencies import with_contact_id
from hamgam.operators.focus import NO_FOCUS, Focus
from hamgam.operators.joins import join_stream_to_dimension
from hamgam.operators.versions import units
from hamgam.operators.write_back import apply_outcomes
from hamgam.plans.reports.dashboard import problem_record_pages
from hamgam.plans.reports.runs import latest_job_status
from hamgam.plans.sync.delivery import undelivered
from hamgam.plans.sync.duplicates import dedupe_members
from hamgam.plans.sync.service_invoices import sync_service_invoices
from hamgam.plans.sync.store_invoices import StoreInvoiceSync, sync_store_invoices
from hamgam.plans.work import get_open_units
from hamgam.session import map_in_parallel
from hamgam.sources.blocks import RowUpdates
from hamgam.sources.folders import materialize
from hamgam.tables import MEMBERSHIPS, SERVICES
from tests.club import (
    INVOICE_HEADER,
    INVOICE_ITEM,
    MEMBER,
    SERVICE_INVOICE,
    SYNCED_SERVICE,
    make_accepted_sale_tables,
    mappings,
)
from tests.helpers import (
    assert_same_rows,
    execute_and_get_plan,
    get_physical_plan,
    make_api_response,
    rows_of,
    session_settings,
)

# Lower the thresholds so Spark plans small inputs as if they were large tables.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture
def members(spark) -> DataFrame:
    """Return skewed memberships where one person accounts for a third of the rows."""
    person_vid = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    return spark.range(0, 60_000, 1, 12).select(
        col("id").alias("idd"),
        person_vid.alias("person_vid"),
        md5(col("id").cast("string")).alias("member_vid"),
        col("id").alias("target_id"),
        *(
            lit(None).cast("string").alias(column)
            for column in ("fetch_status", "fetch_message")
        ),
    )


@pytest.mark.slow
def test_jobs_avoid_cartesian_products_python_udfs_and_unbounded_broadcasts(
    spark, table_sets, monkeypatch, written_plans
):
    """Check final plans and intermediate writes, excluding two jobs that broadcast a bounded number of keys."""
    plans = written_plans
    monkeypatch.setattr("hamgam.sources.store.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("hamgam.operators.joins.MAX_BROADCAST_BYTES", -1)
    excluded_jobs = ("next_work_batch", "reissue_missing_targets")
    jobs = [
        discover_jobs()[name] for name in find_sql_files() if name not in excluded_jobs
    ]
    with session_settings(spark, LARGE_INPUT_CONF):
        plans += map_in_parallel(
            spark, lambda job: get_physical_plan(job(spark, table_sets["empty"])), jobs
        )
    assert not re.findall(r"CartesianProduct|Broadcast\w+|\w*Python\w*", "".join(plans))


def test_contact_lookup_uses_skew_join_for_hot_key(spark, members):
    sales_df = members.select("member_vid", col("person_vid").alias("person_ref"))
    with session_settings(spark, LARGE_INPUT_CONF):
        assert "skew=true" in execute_and_get_plan(
            with_contact_id(sales_df, members, "person_vid")
        )


def test_outcome_write_back_uses_skew_join_for_hot_key(spark, members):
    outcome_columns = {
        "outcome": lit("SYNCED"),
        "message": lit(""),
        "target_id": col("known_id"),
    }
    outcomes_df = units(members, MEMBERSHIPS).withColumns(outcome_columns)
    with session_settings(spark, LARGE_INPUT_CONF):
        assert "skew=true" in execute_and_get_plan(
            apply_outcomes(members, outcomes_df, MEMBERSHIPS, lit(True))
        )


def test_stream_join_salts_hot_key_when_dimension_exceeds_broadcast_limit(
    spark, members
):
    sales_df = members.select("person_vid", "idd")
    dimension_df = members.select("person_vid").distinct()
    with session_settings(
        spark, LARGE_INPUT_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = join_stream_to_dimension(
            sales_df, dimension_df, "person_vid", "idd", max_broadcast_rows=10
        )
        assert_same_rows(joined_df, sales_df)
        partition_sizes = [
            n_rows
            for _, n_rows in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_focus_filters_without_shuffle_and_is_disabled_above_key_limit(spark, members):
    keys_df = spark.createDataFrame(
        [("7",), ("7",), ("nobody",), (None,)], "person_ref string"
    )
    filtered_df = Focus.on(keys_df).narrow(members, "person_vid", "person_ref")
    assert rows_of(filtered_df, "idd") == [(7,)]
    assert "hashpartitioning" not in get_physical_plan(filtered_df)
    assert Focus.on(keys_df, max_rows=3) is NO_FOCUS


def test_open_units_use_pruned_scan_partial_aggregation_and_one_shuffle(site):
    store = site(id_mappings=mappings(MinimumIddFilter={"services": "500"})).store
    plan = get_physical_plan(get_open_units(store, SERVICES))
    assert (
        plan.count("Exchange") == 1 and "partial_max_by" in plan and "Sort" not in plan
    )
    assert "GreaterThan(idd,499)" in plan
    assert (
        "ReadSchema: struct<idd:bigint,service_vid:string,target_id:bigint,fetch_status:string>"
        in plan
    )


def test_pagination_applies_partial_window_group_limit_before_shuffle(site):
    assert re.search(
        r"WindowGroupLimit .* 30, Partial",
        get_physical_plan(site().run(problem_record_pages)),
    )


def test_history_scans_are_filtered_by_semi_join_before_shuffle(
    spark, site, start_focusing, written_plans
):
    start_focusing()
    env = site(**make_accepted_sale_tables(), service_invoices=[SERVICE_INVOICE])
    env.add(
        "api_responses",
        make_api_response("invoice_items", "l1", "deal", 801, response_id=9),
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        env.run(sync_store_invoices)
        env.run(sync_service_invoices)
        undelivered(env.store)

    scan_counts = {"api_responses": 0, "deal_links": 0, "services": 0}
    for lines in map(str.splitlines, written_plans):
        for index, line in enumerate(lines):
            scan_match = re.search(
                r"FileScan parquet \[[^]]*_(?:key|vid)#.*/data/(\w+)\.parquet", line
            )
            if scan_match and scan_match[1] in scan_counts:
                scan_counts[scan_match[1]] += 1
                assert re.search(
                    r"BroadcastHashJoin \[xxhash64.*LeftSemi",
                    "".join(lines[index - 3 : index]),
                ), line
    assert all(scan_counts.values())


@pytest.mark.parametrize(
    "max_broadcast_bytes", [0, 2**20], ids=["many changes", "few changes"]
)
def test_unchanged_rows_are_not_shuffled(
    spark, members, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(
        "hamgam.operators.joins.MAX_BROADCAST_BYTES", max_broadcast_bytes
    )
    updates = RowUpdates(
        materialize(
            members.filter("idd % 100 = 0").select(
                "idd", lit("SYNCED").alias("fetch_status")
            )
        )
    )
    with session_settings(spark, LARGE_INPUT_CONF):
        updated_df = updates.applied_to(
            members.withColumn("read_by", spark_partition_id())
        )
        partition_stats = (
            updated_df.groupBy(spark_partition_id())
            .agg(count_distinct("read_by"), count("*"))
            .collect()
        )
    assert (
        sum(
            n_rows
            for _, n_source_partitions, n_rows in partition_stats
            if n_source_partitions > 1
        )
        < 1000
    )
    assert rows_of(updated_df.groupBy("fetch_status").count()) == [
        (None, 59_400),
        ("SYNCED", 600),
    ]


def test_latest_job_status_partially_aggregates_log_before_shuffle(
    spark, site, written_plans
):
    with session_settings(spark, LARGE_INPUT_CONF):
        plans = [get_physical_plan(site().run(latest_job_status)), *written_plans]
    for plan in plans:
        scan_stage_plan = plan[: plan.index("FileScan parquet [log_id")].rpartition(
            "Exchange hashpartitioning"
        )[2]
        assert "partial_" in scan_stage_plan.splitlines()[1]


def test_line_items_are_filtered_without_shuffle_regardless_of_open_invoice_count(
    spark, site, start_focusing, written_plans
):
    start_focusing()
    headers = [
        INVOICE_HEADER,
        INVOICE_HEADER | {"invoice_vid": "settled", "fetch_status": "SYNCED"},
    ]
    line_items = [
        INVOICE_ITEM,
        INVOICE_ITEM | {"invoice_vid": "settled", "item_vid": "l2"},
    ]
    env = site(
        **make_accepted_sale_tables()
        | {"invoice_headers": headers, "invoice_items": line_items}
    )
    with session_settings(spark, LARGE_INPUT_CONF):
        assert rows_of(
            StoreInvoiceSync(env.store, focus=NO_FOCUS).lines, "item_vid", "product_id"
        ) == [("l1", 600)]
    assert "hashpartitioning(invoice_vid" not in written_plans[-1]


def test_only_trigger_product_line_items_are_joined_to_invoices(site):
    services = [
        SYNCED_SERVICE,
        SYNCED_SERVICE | {"service_vid": "s2", "target_id": 601},
    ]
    line_items = [INVOICE_ITEM, INVOICE_ITEM | {"item_vid": "l2", "product_vid": "s2"}]
    job = StoreInvoiceSync(
        site(
            **make_accepted_sale_tables()
            | {"services": services, "invoice_items": line_items}
        ).store
    )
    assert rows_of(
        job.sales(job.outcomes().withColumn("invoice_reply", lit(1))), "item_key"
    ) == [("l1",)]


def test_duplicate_ranking_reads_only_invoices_of_new_members(
    site, start_focusing, written_plans
):
    start_focusing()
    # The phone number is synthetic.
    duplicate_members = [
        MEMBER | {"member_vid": key, "mobile": "0900"} for key in ("m1", "m2")
    ]
    flagged_df = site(
        memberships=duplicate_members, invoice_headers=[INVOICE_HEADER]
    ).run(dedupe_members)
    assert rows_of(flagged_df, "member_vid", "fetch_status") == [
        ("m1", None),
        ("m2", "SKIPPED"),
    ]
    assert (
        len(
            re.findall(
                r"BroadcastHashJoin \[xxhash64\(person_ref.*LeftSemi",
                "".join(written_plans),
            )
        )
        == 2
    )


def test_focus_materializes_keys_at_most_once(
    spark, site, start_focusing, written_plans
):
    start_focusing()
    store = site(services=[{"title": "wanted"}, {"title": "other"}]).store
    for is_materialized in (False, True):
        assert rows_of(
            store.rows_with("services", "idd", spark.range(2), is_materialized), "title"
        ) == [("wanted",)]
        assert len(written_plans) == 1
