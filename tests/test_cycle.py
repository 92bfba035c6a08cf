"""End-to-end tests for the nightly sync: parity with SQL UPDATEs, crash recovery and interleaved deliveries."""

import json

import pytest
from hamgam.plans.sync.contacts import (
    ContactSync,
    sync_contacts,
    write_back_member_outcomes,
)
from hamgam.plans.sync.cycle import JOB_IDS, nightly_sync_cycle
from hamgam.plans.sync.delivery import deliver_requests, undelivered
from hamgam.plans.sync.products import sync_products
from hamgam.plans.sync.store_invoices import sync_store_invoices
from hamgam.tables import MEMBERSHIPS, SYNCED_TABLE_NAMES
from tests.club import (
    INVOICE_HEADER,
    MEMBER,
    SERVICE,
    make_accepted_sale_tables,
    mappings,
    make_unsynced_tables,
    make_accepting_crm,
)
from tests.helpers import (
    SyncEnvironment,
    SimulatedCrash,
    to_multiset,
    make_api_response,
    rows_of,
    load_duckdb_tables,
)
from tests.sql_nights import judge, record_outcomes

pytestmark = pytest.mark.slow


def deliver_and_get_calls(env: SyncEnvironment) -> list[tuple[str, str]]:
    return rows_of(
        env.run(deliver_requests, crm=make_accepting_crm()), "record_key", "call_type"
    )


def snapshot_store(env: SyncEnvironment) -> dict:
    store = env.store
    tables = {name: to_multiset(store.table(name)) for name in SYNCED_TABLE_NAMES}
    return tables | {
        "links": to_multiset(store.table("deal_links").drop("link_id")),
        "owed": to_multiset(undelivered(store)),
    }


def test_member_write_back_matches_sql_update(spark, on_all_table_sets):
    def assert_matches_sql(data_dir: str) -> None:
        conn = load_duckdb_tables(data_dir)
        judge(conn, ContactSync)
        record_outcomes(conn, MEMBERSHIPS)
        expected = conn.sql(
            "SELECT idd, fetch_status, target_id, effect, fetch_message FROM memberships ORDER BY idd"
        )
        actual_rows = rows_of(write_back_member_outcomes(spark, data_dir))
        for row, (*expected_state, old_message) in zip(
            actual_rows, expected.fetchall(), strict=True
        ):
            _, status, _, effect, message = row
            assert list(row[:-1]) == expected_state
            if effect == "processed":
                assert message is None if status == "SYNCED" else message
            else:
                assert message == (
                    "Superseded by a newer entry"
                    if effect == "superseded"
                    else old_message
                )

    on_all_table_sets(assert_matches_sql)


@pytest.mark.usefixtures("small_blocks")
def test_cycle_with_repeated_crashes_matches_uninterrupted_run(
    spark, table_sets, tmp_path, stop_before
):
    baseline_env, crashing_env = (
        SyncEnvironment(spark, table_sets["awkward"], str(tmp_path / name))
        for name in ("calm", "troubled")
    )
    baseline_env.run(nightly_sync_cycle)
    crash_points = [
        "tables/memberships",
        "outbox/sync_contacts",
        "tables/services",
        "tables/deal_links",
        "tables/invoice_headers",
        "outbox/deals_of_service_invoices",
        "outcomes/receipts",
    ]
    for dataset in crash_points:
        stop_before(dataset)
        with pytest.raises(SimulatedCrash):
            crashing_env.run(nightly_sync_cycle)
    crashing_env.run(nightly_sync_cycle)
    assert snapshot_store(crashing_env) == snapshot_store(baseline_env)

    logged_jobs = [
        job_id
        for _, job_id in rows_of(
            baseline_env.written("tables/sync_log"), "log_id", "job_id"
        )
    ]
    assert logged_jobs == sorted(JOB_IDS * 2, key=JOB_IDS.index)
    crashes_df = (
        crashing_env.written("tables/sync_log")
        .filter("message LIKE '%critical exception%'")
        .orderBy("log_id")
    )
    logged_crashes = [
        (entry.run_status, json.loads(entry.details)["error"])
        for entry in crashes_df.collect()
    ]
    assert logged_crashes == [("FAILURE", dataset) for dataset in crash_points]


def test_crash_after_table_update_creates_no_duplicates(site, stop_before):
    env = site(**make_accepted_sale_tables())
    env.add(
        "api_responses",
        make_api_response("invoice_items", "l1", "deal", 801, response_id=9),
    )
    stop_before("spent_answers/invoice_headers")
    with pytest.raises(SimulatedCrash):
        env.run(sync_store_invoices)
    assert env.states("invoice_headers") == [("SYNCED", None, 700)]
    assert rows_of(env.run(sync_store_invoices), "outcome", "target_id") == [
        ("SYNCED", 700)
    ]
    assert env.store.table("deal_links").count() == 1
    assert undelivered(env.store).isEmpty()


def test_version_added_after_crash_is_not_marked_synced(site, stop_before):
    env = site(
        id_mappings=mappings(),
        services=[SERVICE],
        api_responses=[make_api_response("services", "s1", "create", {"id": 600})],
    )
    stop_before("tables/services")
    with pytest.raises(SimulatedCrash):
        env.run(sync_products)
    env.add("services", SERVICE | {"idd": 2, "price": 950})
    env.run(sync_products)
    assert env.states("services") == [("SYNCED", None, 600), (None, None, None)]
    env.run(sync_products)
    assert env.requests("outbox/sync_products")["s1", "edit"]["sellPrice"] == 950


def test_version_added_during_in_flight_request_is_queued_as_edit_after_response(site):
    env = site(id_mappings=mappings(), memberships=[MEMBER])
    env.run(sync_contacts)
    env.add(
        "api_responses",
        make_api_response("memberships", "m1", "create", {"id": 500}, response_id=1),
    )
    env.add("memberships", MEMBER | {"idd": 2, "member_vid": "m2"})
    assert rows_of(env.run(sync_contacts), "idd", "outcome", "target_id") == [
        (1, "SYNCED", 500)
    ]
    env.run(sync_contacts)
    assert list(env.requests("outbox/sync_contacts")) == [("m2", "edit")]


def test_version_added_after_interrupted_delivery_is_not_marked_synced(
    site, stop_before
):
    env = site(id_mappings=mappings(), services=[SERVICE])
    stop_before("outcomes/services")
    with pytest.raises(SimulatedCrash):
        env.run(nightly_sync_cycle, jobs=["sync_products"], crm=make_accepting_crm())
    env.add("services", SERVICE | {"idd": 2, "price": 950})
    env.run(sync_products)
    assert env.states("services") == [("SYNCED", None, 600), (None, None, None)]


def test_cycle_runs_only_selected_jobs_and_rejects_unknown_jobs(site):
    env = site(**make_unsynced_tables())
    env.run(nightly_sync_cycle, jobs=["sync_products"])
    assert rows_of(env.store.table("sync_log"), "job_id") == [("sync_products",)] * 2
    with pytest.raises(ValueError, match="sync_everything"):
        env.run(nightly_sync_cycle, jobs=["sync_everything"])


def test_single_cycle_with_crm_fully_syncs_new_club(site):
    env = site(**make_unsynced_tables())
    assert (
        rows_of(env.run(nightly_sync_cycle, crm=make_accepting_crm()), "fetch_status")
        == [("SYNCED",)] * 5
    )
    calls = [
        row[1:]
        for row in rows_of(
            env.store.table("api_responses"), "response_id", "record_key", "call_type"
        )
    ]
    assert sorted(calls[:2]) == [("0", "categories"), ("21", "bank_account")]
    assert calls[2:-2] == [
        ("m1", "create"),
        ("classes", "category"),
        ("s1", "create"),
        *[
            (invoice, call)
            for invoice in ("h1", "v1")
            for call in ("create", "confirm")
        ],
        ("r1", "create"),
    ]
    assert rows_of(env.store.table("deal_links"), "invoice_vid", "item_key") == [
        ("h1", "l1"),
        ("v1", "v1"),
    ]
    assert deliver_and_get_calls(env) == []


def test_failed_deal_is_retried_only_when_invoice_is_resynced(site):
    env = site(**make_accepted_sale_tables())
    env.add(
        "api_responses",
        make_api_response(
            "invoice_items", "l1", "deal", {"message": "Down"}, 503, response_id=3
        ),
    )
    env.run(sync_store_invoices)
    assert undelivered(env.store).isEmpty()

    env.add("invoice_headers", INVOICE_HEADER | {"idd": 2})
    edit_response = make_api_response(
        "invoice_headers", "h1", "edit", {"id": 700}, response_id=4
    )
    env.add(
        "api_responses",
        edit_response,
        make_api_response("invoice_headers", "h1", "confirm", True, response_id=5),
    )
    env.run(sync_store_invoices)
    assert rows_of(undelivered(env.store), "record_key", "call_type") == [
        ("l1", "deal")
    ]
