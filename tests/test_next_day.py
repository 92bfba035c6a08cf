"""Tests for next-day processing: merging a new source extract and running a second cycle with versioned responses."""

import pytest

from hamgam.plans.sync.cycle import JOB_IDS, nightly_sync_cycle, second_night_cycle
from hamgam.plans.sync.products import sync_products
from hamgam.plans.sync.source_changes import (
    merge_source_changes,
    resend_outdated_records,
    unsent_source_changes,
)
from hamgam.tables import SERVICES
from tests.club import (
    INVOICE_HEADER,
    INVOICE_ITEM,
    RECEIPT,
    SERVICE,
    SYNCED_SERVICE,
    make_accepted_sale_tables,
    mappings,
)
from tests.helpers import (
    SimulatedCrash,
    make_next_day_row,
    make_api_response,
    rows_of,
    session_settings,
)


def test_merge_upserts_rows_preserves_sync_state_and_is_idempotent(site):
    source_rows = [
        make_next_day_row("services", 1, SERVICE | {"price": 1}),
        make_next_day_row("services", 1, SERVICE | {"price": 950, "title": None}),
        make_next_day_row("services", 2, SERVICE | {"fetch_status": "FAILED"}),
        make_next_day_row("services", 3, SERVICE | {"target_id": 7}),
        make_next_day_row("services", 3, None),
    ]
    env = site(services=[SYNCED_SERVICE, SERVICE], next_rows=source_rows)
    assert rows_of(
        env.run(merge_source_changes),
        "idd",
        "change_type",
        "changed_columns",
        "target_id",
    ) == [
        (1, "corrected", ("price", "title"), 600),
        (2, "unchanged", (), None),
        (3, "inserted", (), 7),
    ]
    assert rows_of(env.run(merge_source_changes), "change_type") == [("unchanged",)] * 3
    assert rows_of(
        env.store.table("services"), "idd", "title", "price", "fetch_status"
    ) == [
        (1, None, 950, "SYNCED"),
        (2, "Yoga", 900, None),
        (3, "Yoga", 900, None),
    ]
    assert len(env.store.table_writes("services").versions()) == 1


def test_detects_source_changes_that_sync_would_miss(site):
    synced_headers = [
        INVOICE_HEADER
        | {"invoice_vid": key, "fetch_status": "SYNCED", "target_id": 700}
        for key in ("h1", "h2", "h3")
    ]
    source_rows = [
        make_next_day_row("invoice_items", 1, INVOICE_ITEM | {"invoice_vid": "h2"}),
        make_next_day_row("invoice_items", 2, INVOICE_ITEM | {"is_delete": False}),
        make_next_day_row("invoice_items", 3, INVOICE_ITEM | {"quantity": 5}),
        make_next_day_row("invoice_items", 9, INVOICE_ITEM | {"invoice_vid": "h3"}),
        make_next_day_row("invoice_headers", 9, INVOICE_HEADER | {"invoice_vid": "h3"}),
        make_next_day_row("services", 1, SERVICE | {"price": 950}),
    ]
    env = site(
        invoice_headers=synced_headers,
        invoice_items=[INVOICE_ITEM] * 4,
        services=[SYNCED_SERVICE],
        next_rows=source_rows,
    )
    assert rows_of(env.run(unsent_source_changes)) == [
        ("invoice_headers", "h1", 1, 700, False, 0, 2, 1),
        ("invoice_headers", "h2", 2, 700, False, 1, 0, 0),
        ("services", "s1", 1, 600, True, 0, 0, 0),
    ]


def test_outdated_records_are_resent_as_edits_and_never_recreated(site):
    service_without_id = SYNCED_SERVICE | {"service_vid": "s2", "target_id": 1}
    env = site(
        id_mappings=mappings(),
        services=[SYNCED_SERVICE, service_without_id],
        receipts=[RECEIPT | {"fetch_status": "SYNCED", "target_id": 800}],
        api_responses=[make_api_response("services", "s1", "edit", {"id": 600})],
        next_rows=[
            make_next_day_row("services", 1, SERVICE | {"price": 950}),
            make_next_day_row("services", 2, service_without_id | {"price": 950}),
            make_next_day_row("receipts", 1, RECEIPT | {"amount": 1900}),
        ],
    )
    assert rows_of(env.run(resend_outdated_records)) == [
        ("receipts", "r1", 1, 800, False),
        ("services", "s1", 1, 600, True),
        ("services", "s2", 2, 1, False),
    ]
    assert rows_of(env.written("reports/to_mend_by_hand"), "group_key") == [
        ("r1",),
        ("s2",),
    ]
    assert rows_of(env.store.table("receipts"), "amount", "fetch_status") == [
        (1900, "SYNCED")
    ]
    assert rows_of(env.store.table("services"), "idd", "price", "fetch_status") == [
        (1, 950, None),
        (2, 950, "SYNCED"),
    ]
    assert rows_of(env.run(sync_products), "idd", "outcome") == [(1, "WAITING")]
    assert rows_of(env.written("in_flight/services"), "record_key", "call_type") == [
        ("s1", "edit")
    ]


@pytest.mark.slow
def test_second_cycle_requests_only_new_work_and_recovers_from_crashes(
    site, stop_before
):
    sale_tables = make_accepted_sale_tables()
    create_response, confirm_response = sale_tables["api_responses"]
    env = site(
        **sale_tables
        | {
            "services": [
                SYNCED_SERVICE,
                *(SERVICE | {"service_vid": key} for key in ("refused", "overtaken")),
            ],
            "api_responses": [
                create_response,
                make_api_response(
                    "services", "refused", "create", {"message": "Too dear"}, 422
                ),
            ],
            "next_rows": [
                make_next_day_row(
                    "services", 2, SERVICE | {"service_vid": "refused", "price": 90}
                ),
                make_next_day_row(
                    "services", 4, SERVICE | {"service_vid": "overtaken", "price": 950}
                ),
            ],
            "next_responses": [
                confirm_response | {"version_idd": 1},
                make_api_response(
                    "services", "overtaken", "create", {"id": 603}, version_idd=3
                ),
                make_api_response("services", "refused", "create", {"id": 604}),
                make_api_response("invoice_items", "l1", "deal", 801),
            ],
        }
    )
    for dataset in (
        "outcomes/invoice_headers",
        "reports/rows_affected",
        "tables/deal_links",
    ):
        stop_before(dataset)
        with pytest.raises(SimulatedCrash):
            env.run(second_night_cycle)
    env.run(second_night_cycle)

    assert env.states("services")[1:] == [
        (None, "Retrying all as per user request", None),
        *[(None, None, None)] * 2,
    ]
    pending_requests = {
        call: (body.get("id"), body["sellPrice"])
        for call, body in env.requests("outbox/sync_products").items()
    }
    assert pending_requests == {
        ("refused", "create"): (None, 90),
        ("overtaken", "edit"): (603, 950),
    }
    assert env.states("invoice_headers") == [("SYNCED", None, 700)]
    assert env.requests("outbox/sync_store_invoices") == {}
    assert rows_of(env.store.table("deal_links"), "item_key", "deal_id") == [
        ("l1", 801)
    ]
    finished_runs_df = env.store.table("sync_log").filter(
        "run_status <> 'STARTED' AND message NOT LIKE '%critical%'"
    )
    assert rows_of(finished_runs_df.groupBy("job_id").count()) == [
        (job_id, 2) for job_id in sorted(JOB_IDS)
    ]

    env.add(
        "next_responses",
        make_api_response(
            "services", "overtaken", "edit", {"id": 603}, response_id=9, version_idd=4
        ),
    )
    env.run(nightly_sync_cycle, jobs=["sync_products"], versioned_replies=True)
    assert env.states("services")[2:] == [("SYNCED", None, 603)] * 2


def test_jobs_in_later_cycle_share_one_scan_per_response_log(
    spark, site, start_focusing, written_plans
):
    start_focusing()
    env = site(
        id_mappings=mappings(),
        services=[SERVICE, SERVICE | {"service_vid": "late"}],
        next_responses=[
            make_api_response("services", "s1", "create", {"id": 603}, version_idd=1)
        ],
    )
    env.run(sync_products)
    env.add("services", SERVICE | {"idd": 3, "price": 950})
    env.add(
        "api_responses",
        make_api_response("services", "late", "create", {"id": 604}, response_id=1),
    )
    written_plans.clear()
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        env.run(
            nightly_sync_cycle,
            jobs=["sync_products", "sync_receipts"],
            versioned_replies=True,
        )

    for log_table in ("api_responses", "next_responses"):
        assert "".join(written_plans).count(f"/data/{log_table}.parquet") == 1
    assert env.states("services") == [
        (None, None, None),
        ("SYNCED", None, 604),
        (None, None, None),
    ]
    pending_requests = {
        call: (body["id"], body["sellPrice"])
        for call, body in env.requests("outbox/sync_products").items()
    }
    assert pending_requests == {("s1", "edit"): (603, 950)}


def test_response_appended_after_log_split_is_visible(site, start_focusing):
    start_focusing()
    env = site(
        api_responses=[
            make_api_response(table, "early", "create", {})
            for table in ("services", "receipts")
        ]
    )
    store = env.store
    store.split_log("api_responses")
    assert rows_of(store.rows_about("api_responses", (SERVICES,)), "record_key") == [
        ("early",)
    ]
    env.add(
        "api_responses",
        make_api_response("services", "late", "create", {}, response_id=3),
    )
    assert rows_of(store.rows_about("api_responses", (SERVICES,)), "record_key") == [
        ("early",),
        ("late",),
    ]
