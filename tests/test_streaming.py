"""Streams under late rows, stops and replayed batches."""

import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hamgam.expected import expected_sql
from hamgam.sources.datasets import Dataset
from hamgam.sources.schemas import LONG, STRING, build_schema
from hamgam.streaming.keyed_table import KeyedTable
from hamgam.streaming.records import (
    stream_deal_candidates,
    stream_member_activity,
    stream_status_counts,
    stream_work_units,
)
from hamgam.streaming.replies import (
    stream_api_health,
    stream_product_answers,
    stream_unconfirmed_invoices,
)
from tests.club import INVOICE_ITEM, SYNCED_SERVICE, TRIGGER_PRODUCT, mappings
from tests.helpers import (
    INPUT_TABLES,
    NOON,
    assert_same_rows,
    create_df,
    get_physical_plan,
    make_api_response,
    rows_of,
    session_settings,
    load_duckdb_tables,
    read_rows,
)

STREAM_SOURCES = {
    stream_work_units: ["memberships"],
    stream_status_counts: ["invoice_headers"],
    stream_member_activity: ["invoice_headers", "service_invoices"],
    stream_deal_candidates: ["invoice_items"],
    stream_product_answers: ["api_responses"],
    stream_api_health: ["api_responses"],
    stream_unconfirmed_invoices: ["api_responses"],
}


@pytest.mark.slow
@pytest.mark.parametrize("job", STREAM_SOURCES)
def test_neither_arrival_order_nor_stops_change_the_result(
    site, table_sets, monkeypatch, job
):
    """Half of the rows come later through the inbox, and two batches stop right after their first write."""
    tables = {name: read_rows(table_sets["awkward"], name) for name in INPUT_TABLES}
    late = {}
    for name in STREAM_SOURCES[job]:
        random.Random(3).shuffle(tables[name])
        tables[name], late[name] = tables[name][::2], tables[name][1::2]
    club = site(**tables)

    commit = Dataset.commit
    stops = {"batch.1", "batch.3"}

    def commit_then_stop(*arguments, **options):
        version = commit(*arguments, **options)
        if version.tag in stops:
            stops.remove(version.tag)
            raise InterruptedError("made-up stop")
        return version

    monkeypatch.setattr(Dataset, "commit", commit_then_stop)
    for arriving in ({}, late):
        for name, rows in arriving.items():
            club.drop_in_inbox(name, *rows)
        with pytest.raises(StreamingQueryException, match="made-up stop"):
            club.run(job)
        club.run(job)

    assert_same_rows(
        club.run(job),
        load_duckdb_tables(table_sets["awkward"])
        .sql(expected_sql(job.__name__))
        .fetchall(),
    )
    assert (
        len(list(Path(club.state_dir).glob("streams/*/checkpoint/commits/[0-9]*"))) == 4
    )


def test_only_changed_units_reach_the_outbox(site):
    person = {"person_vid": "p1"}
    club = site(memberships=[person | {"idd": 5, "member_vid": "new"}])
    club.run(stream_work_units)
    club.drop_in_inbox("memberships", person | {"idd": 1, "member_vid": "old"})
    club.run(stream_work_units)
    club.drop_in_inbox(
        "memberships", person | {"idd": 2, "target_id": 500, "fetch_status": "SYNCED"}
    )
    assert rows_of(club.run(stream_work_units)) == [("p1", 5, "new", 500, "UPDATE")]
    assert rows_of(club.written("streams/work_units/outbox"), "idd", "sync_action") == [
        (5, "CREATE"),
        (5, "UPDATE"),
    ]


def test_a_late_404_retracts_a_products_outcome_until_the_create_is_answered(site):
    club = site(
        services=[{"service_vid": "s1", "target_id": 600}],
        api_responses=[make_api_response("services", "s1", "edit", {"id": 600})],
    )
    assert rows_of(club.run(stream_product_answers)) == [
        ("s1", "edit", 1, "SYNCED", 600)
    ]
    club.drop_in_inbox(
        "api_responses",
        make_api_response("services", "s1", "edit", {}, 404, response_id=2),
    )
    assert club.run(stream_product_answers).isEmpty()
    club.drop_in_inbox(
        "api_responses",
        make_api_response("services", "s1", "create", {"id": 601}, response_id=3),
    )
    assert rows_of(club.run(stream_product_answers)) == [
        ("s1", "create", 3, "SYNCED", 601)
    ]


def test_a_late_confirmation_closes_an_alert_only_if_it_was_in_time(site):
    delays = {"at once": 0, "on the hour": 3600, "too late": 3601, "too early": -1}
    club = site(
        api_responses=[
            make_api_response("invoice_headers", key, "create", {"id": 700})
            for key in delays
        ]
    )
    assert club.run(stream_unconfirmed_invoices).count() == 4
    confirmations = (
        make_api_response(
            "invoice_headers",
            key,
            "confirm",
            True,
            response_id=9000 + delay,
            answered_at=NOON + timedelta(seconds=delay),
        )
        for key, delay in delays.items()
    )
    club.drop_in_inbox("api_responses", *confirmations)
    assert rows_of(club.run(stream_unconfirmed_invoices), "record_key") == [
        ("too early",),
        ("too late",),
    ]


def test_a_keyed_table_stays_right_through_merges_and_replays(spark, site):
    schema = build_schema(key=STRING, value=LONG)
    table = KeyedTable(site().store.dataset("keyed"), ["key"], schema, merge_after=2)
    expected = {}
    for batch_id, keys in enumerate(["ab", "bc", "a", "d", "cd", "a", "b"]):
        rows = dict.fromkeys(keys, batch_id)
        for _ in range(2):
            table.upsert(spark.createDataFrame(rows.items(), schema), batch_id)
            assert dict(table.before(batch_id).collect()) == expected
        expected |= rows
        assert_same_rows(table.read(), expected.items())
        assert len(table.dataset.current()) <= 3


def test_state_is_partitioned_by_cores_and_not_by_the_sessions_shuffle_setting(
    spark, site
):
    club = site(invoice_headers=[{"person_ref": "m1"}])
    with session_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        club.run(stream_member_activity)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    partitions = Path(club.state_dir).glob("streams/*/checkpoint/state/0/[0-9]*")
    assert len(list(partitions)) == spark.sparkContext.defaultParallelism


def test_a_lookup_in_a_keyed_table_asks_the_scan_for_its_buckets_only(spark, site):
    rows = spark.range(1000).selectExpr("string(id) AS key", "id AS value")
    table = KeyedTable(site().store.dataset("keyed"), ["key"], rows.schema)
    table.upsert(rows, 0)
    found = table.read(rows.filter("value = 7"))
    assert rows_of(found) == [("7", 7)]
    assert "EqualTo(bucket," in get_physical_plan(found)


def test_a_batch_judges_only_the_invoices_that_it_brings_replies_for(site):
    accepted = [
        make_api_response("invoice_headers", key, "create", {"id": 700})
        for key in ("h1", "h2")
    ]
    club = site(
        api_responses=[
            *accepted,
            make_api_response("services", "s1", "create", {"id": 600}),
        ]
    )
    club.run(stream_unconfirmed_invoices)
    club.drop_in_inbox(
        "api_responses",
        make_api_response("invoice_headers", "h2", "confirm", True, response_id=9),
    )
    assert rows_of(club.run(stream_unconfirmed_invoices), "record_key") == [("h1",)]
    judgements = club.written("streams/unconfirmed_invoices/alerts")
    assert rows_of(judgements, "record_key", "is_open") == [
        ("h1", True),
        ("h2", False),
        ("h2", True),
    ]
    assert (
        club.written("streams/unconfirmed_invoices/backfill/api_responses").count() == 2
    )


def test_a_line_is_flagged_once_although_its_trigger_changes_level(spark, site):
    club = site(
        id_mappings=mappings(),
        services=[SYNCED_SERVICE],
        invoice_items=[INVOICE_ITEM],
        deal_triggers=[TRIGGER_PRODUCT],
    )
    club.run(stream_deal_candidates)
    club.store.replace_table(
        "deal_triggers",
        create_df(spark, "deal_triggers", [TRIGGER_PRODUCT | {"funnel_level_id": 6}]),
    )
    club.drop_in_inbox(
        "invoice_items",
        INVOICE_ITEM | {"idd": 2},
        INVOICE_ITEM | {"idd": 3, "item_vid": "l2"},
    )
    assert rows_of(club.run(stream_deal_candidates)) == [
        ("h1", "l1", 600, 5),
        ("h1", "l2", 600, 6),
    ]
