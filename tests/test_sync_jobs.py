"""Tests for sync job outputs: table states, messages, outboxes, deals and log entries."""

import json

import pytest

from hamgam.plans.reports.records import work_units
from hamgam.plans.reports.runs import repeat_failures, run_history
from hamgam.plans.reports.search import explorer_search
from hamgam.plans.sync.contacts import (
    assign_contact_owner,
    sync_contacts,
    write_back_member_outcomes,
)
from hamgam.plans.sync.cycle import summarise_sync_runs
from hamgam.plans.sync.deals import append_deal_links
from hamgam.plans.sync.duplicates import dedupe_members
from hamgam.plans.sync.products import sync_products
from hamgam.plans.sync.receipts import sync_receipts
from hamgam.plans.sync.service_invoices import (
    create_service_deals,
    sync_service_invoices,
)
from hamgam.plans.sync.store_invoices import create_store_deals, sync_store_invoices
from hamgam.plans.work import WorkSelection, get_open_units
from hamgam.tables import RECEIPTS
from tests.club import (
    MEMBER,
    RECEIPT,
    SERVICE,
    SERVICE_INVOICE,
    SYNCED_MEMBER,
    SYNCED_SERVICE,
    TRIGGER_PRODUCT,
    make_accepted_sale_tables,
    mappings,
)
from tests.helpers import (
    SyncEnvironment,
    assert_same_rows,
    make_lookup_response,
    make_api_response,
    rows_of,
)

INACTIVE_TRIGGER_CASES = {
    "switched off": {
        "id_mappings": mappings(SystemSettings={"DealCreationEnabled": "0"})
    },
    "no triggers": {"deal_triggers": []},
    "another product": {"deal_triggers": [TRIGGER_PRODUCT | {"product_id": 601}]},
    "no funnel level": {"deal_triggers": [TRIGGER_PRODUCT | {"funnel_level_id": 0}]},
}


@pytest.mark.parametrize(
    ("start_point", "open_services"),
    [("", 5), ("3", 3), ("6", 0), ("-3", 5), ("3 ", 5)],
)
def test_minimum_idd_filter_excludes_older_rows(site, start_point, open_services):
    services = [{"service_vid": f"s{n}"} for n in range(5)]
    env = site(
        services=services,
        id_mappings=mappings(MinimumIddFilter={"services": start_point}),
    )
    assert env.run(work_units).count() == open_services


@pytest.mark.parametrize("batch_size", [None, 5])
def test_deleted_and_skipped_rows_can_be_excluded(site, batch_size):
    store = site(
        receipts=[
            RECEIPT,
            RECEIPT | {"fetch_status": "SKIPPED"},
            RECEIPT | {"is_delete": True},
        ]
    ).store
    for exclusions, idd in {(): 3, ("deleted",): 2, ("deleted", "skipped"): 1}.items():
        assert rows_of(
            get_open_units(
                store, RECEIPTS, selection=WorkSelection(batch_size, exclusions)
            ),
            "idd",
        ) == [(idd,)]
    with pytest.raises(ValueError, match="old"):
        WorkSelection(hold_back=["old"])


def test_marked_duplicates_are_not_synced_when_excluded(site):
    duplicates = [
        MEMBER | {"mobile": "0900"},
        MEMBER | {"mobile": "0900", "person_vid": "p2", "member_vid": "m2"},
    ]
    env = site(id_mappings=mappings(), memberships=duplicates)
    env.run(dedupe_members)
    assert rows_of(
        env.run(sync_contacts, hold_back=["skipped", "deleted"]), "person_vid"
    ) == [("p2",)]


def test_batch_size_limits_run_to_first_groups(site):
    env = site(
        id_mappings=mappings(),
        services=[SERVICE | {"service_vid": key} for key in "cab"],
    )
    assert rows_of(env.run(sync_products, batch_size=2), "service_vid") == [
        ("a",),
        ("b",),
    ]


def test_synced_contact_supersedes_other_versions_of_same_person(site):
    versions = [
        MEMBER | {"member_vid": "before the start", "fetch_status": "FAILED"},
        SYNCED_MEMBER | {"member_vid": "older"},
        MEMBER | {"target_id": 1, "fetch_message": "Retrying as per user request"},
        MEMBER | {"member_vid": None, "fetch_status": "FAILED"},
    ]
    env = site(
        memberships=versions,
        id_mappings=mappings(MinimumIddFilter={"memberships": "2"}),
        api_responses=[make_api_response("memberships", "m1", "edit", {})],
    )
    env.run(write_back_member_outcomes)
    expected_states = [
        ("FAILED", None, None),
        ("SUPERSEDED", "Superseded by a newer entry", 500),
        ("SYNCED", None, 500),
        ("FAILED", None, None),
    ]
    assert env.states("memberships") == expected_states
    assert rows_of(env.written("reports/member_write_back")) == [
        ("none", 2),
        ("processed", 1),
        ("superseded", 1),
    ]
    env.run(write_back_member_outcomes)
    assert env.states("memberships") == expected_states


def test_invoice_error_messages_are_actionable(site):
    overrides_by_case = {
        "buyer": {"person_ref": None},
        "product": {"product_vid": "gone"},
        "branch": {"organization_vid": None},
        "cashier": {"creator_vid": "sara"},
        "unit": {"unit_ref": None},
        "bank": {"organization_vid": "south"},
        "timeout": {},
        "mute": {},
        "draft": {},
    }
    responses = [
        make_api_response(
            "service_invoices", "timeout", "create", None, None, net_error="timeout"
        ),
        make_api_response("service_invoices", "mute", "create", {}),
        make_api_response("service_invoices", "draft", "create", {"id": 700}),
        make_api_response(
            "service_invoices", "draft", "confirm", {"message": "Period is closed"}, 422
        ),
    ]
    env = site(
        id_mappings=mappings(
            Organization={"north": "21", "south": "22"},
            CreatorUser={"ali": "31", "sara": "3x"},
        ),
        memberships=[SYNCED_MEMBER],
        services=[SYNCED_SERVICE],
        service_invoices=[
            SERVICE_INVOICE | overrides | {"invoice_vid": key}
            for key, overrides in overrides_by_case.items()
        ],
        api_responses=responses,
    )
    env.run(sync_service_invoices)
    assert env.states("service_invoices") == [
        (
            "FAILED",
            "Dependency not met: Contact for member_vid 'None' has not been synced (missing target id).",
            None,
        ),
        (
            "FAILED",
            "Dependency not met: Product for product_vid 'gone' has not been synced (missing target id).",
            None,
        ),
        (
            "SKIPPED",
            "Cannot get mapping for type 'Organization' with a NULL source ID.",
            None,
        ),
        (
            "FAILED",
            "Mapping of type 'CreatorUser' for source ID 'sara' is not an integer: '3x'.",
            None,
        ),
        (
            "SKIPPED",
            "No mapping found for type 'ProductUnit' with source ID 'None'.",
            None,
        ),
        ("FAILED", "Could not find a default bank account for organization 22.", None),
        ("FAILED", "API Error (504): The request timed out.", None),
        ("FAILED", "Sync successful but received no target id.", None),
        (
            "FAILED",
            "Invoice 700 created, but status update failed: API Error (422): Period is closed",
            700,
        ),
    ]
    assert env.requests("outbox/sync_service_invoices") == {}


def test_waiting_and_retried_receipts_stay_pending(site):
    receipts = [
        RECEIPT,
        RECEIPT | {"receipt_vid": "no amount", "amount": None},
        RECEIPT | {"receipt_vid": "closed"},
    ]
    error_response = make_api_response(
        "receipts",
        "closed",
        "create",
        {"error": "Period is closed", "addedIncomes": [{"id": 9}]},
    )
    env = site(
        id_mappings=mappings(),
        memberships=[SYNCED_MEMBER],
        receipts=receipts,
        api_responses=[error_response],
    )
    env.run(sync_receipts)
    pending = (None, None, None)
    assert env.states("receipts") == [
        pending,
        pending,
        ("FAILED", "API business logic error: Period is closed", None),
    ]
    assert list(env.requests("outbox/sync_receipts")) == [("r1", "create")]


def test_sync_preserves_business_columns(spark, table_sets, tmp_path):
    env = SyncEnvironment(spark, table_sets["awkward"], str(tmp_path))
    state_columns = ["fetch_status", "fetch_message", "target_id"]
    original_df = env.store.table("service_invoices")
    env.run(sync_service_invoices)
    assert env.store.table_writes("service_invoices").versions()
    assert_same_rows(
        env.store.table("service_invoices").drop(*state_columns),
        original_df.drop(*state_columns),
    )


def test_deduplication_logs_counts_per_pass_and_is_idempotent(site):
    identifiers = [("0900", "1"), ("0900", "2"), ("0911", "2"), ("", None)]
    env = site(
        memberships=[
            {"member_vid": f"m{n}", "mobile": m, "national_code": c}
            for n, (m, c) in enumerate(identifiers)
        ]
    )
    assert rows_of(env.run(dedupe_members), "idd", "duplicate_by") == [
        (1, "phone number"),
        (2, "national code"),
        (3, None),
        (4, None),
    ]
    assert env.run(dedupe_members).filter("duplicate_by IS NOT NULL").isEmpty()
    assert len(env.store.table_writes("memberships").versions()) == 1

    log_entries = env.store.table("sync_log").orderBy("log_id").collect()
    assert [entry.run_status for entry in log_entries] == ["STARTED", "SUCCESS"] * 2
    assert json.loads(log_entries[1].details) == {
        "phone_duplicates_skipped": 1,
        "nat_code_duplicates_skipped": 1,
    }


def test_deduplication_supports_case_insensitive_collation(site):
    env = site(
        memberships=[
            {"member_vid": "m1", "national_code": "ab1 "},
            {"member_vid": "m2", "national_code": "AB1"},
        ]
    )
    assert rows_of(env.run(dedupe_members), "fetch_status") == [(None,), (None,)]
    assert rows_of(
        env.run(dedupe_members, collation="UTF8_LCASE_RTRIM"), "fetch_status"
    ) == [(None,), ("SKIPPED",)]


@pytest.mark.parametrize(
    "change", INACTIVE_TRIGGER_CASES.values(), ids=INACTIVE_TRIGGER_CASES
)
def test_no_deal_without_an_active_trigger(site, change):
    env = site(**make_accepted_sale_tables() | change)
    assert rows_of(env.run(sync_store_invoices), "outcome") == [("SYNCED",)]
    assert env.requests("outbox/deals_of_invoice_items") == {}


def test_trigger_product_sale_creates_exactly_one_deal(site):
    env = site(**make_accepted_sale_tables())
    env.run(create_store_deals)
    deal = env.requests("outbox/deals_of_invoice_items")["l1", "deal"]
    assert {name: value for name, value in deal.items() if value != []} == {
        "title": "فرصت فروش برای محصول: Yoga - از فاکتور شماره: 1-17",
        "amount": 1800,
        "funnelLevelID": 5,
        "personContectIDs": [500],
        "productIDs": [600],
        "ownerUserID": 31,
        "description": "Automatically generated from source invoice VID: h1",
    }

    env.add(
        "api_responses",
        make_api_response("invoice_items", "l1", "deal", 801, response_id=9),
    )
    assert rows_of(env.run(create_store_deals), "deal_id") == [(801,)]
    assert env.run(create_store_deals).isEmpty()
    assert env.requests("outbox/deals_of_invoice_items") == {}
    assert rows_of(
        env.run(append_deal_links), "invoice_vid", "item_key", "deal_id", "is_new"
    ) == [
        ("h1", "l1", 801, False),
    ]


def test_invoice_stays_synced_when_deal_is_rejected(site):
    env = site(**make_accepted_sale_tables())
    env.add(
        "api_responses",
        make_api_response(
            "invoice_items", "l1", "deal", {"message": "No"}, 400, response_id=9
        ),
    )
    env.run(sync_store_invoices)
    assert env.states("invoice_headers") == [("SYNCED", None, 700)]
    assert env.store.table("deal_links").isEmpty()


def test_undelivered_deal_stays_in_outbox_after_next_run(site):
    env = site(**make_accepted_sale_tables())
    env.run(sync_store_invoices)
    assert env.run(sync_store_invoices).isEmpty()
    assert list(env.requests("outbox/deals_of_invoice_items")) == [("l1", "deal")]


def test_summaries_are_logged_for_every_job_without_modifying_source_tables(site):
    env = site(**make_accepted_sale_tables())
    summaries_df = env.run(summarise_sync_runs)
    log_df = env.store.table("sync_log")
    assert log_df.select("log_id").distinct().count() == 10
    log_columns = ["job_id", "run_status", "message"]
    assert_same_rows(
        log_df.filter("duration_s > 0").select(*log_columns),
        summaries_df.select(*log_columns),
    )
    assert env.states("invoice_headers") == [(None, None, None)]


def test_final_log_entry_has_item_counts_and_details(site):
    members = [
        MEMBER,
        MEMBER
        | {"person_vid": "p2", "member_vid": "m2", "gender": 9, "last_name": None},
    ]
    env = site(
        id_mappings=mappings(),
        memberships=members,
        api_responses=[make_api_response("memberships", "m1", "create", {"id": 500})],
    )
    env.run(sync_contacts)
    start_entry, final_entry = env.store.table("sync_log").orderBy("log_id").collect()
    assert (start_entry.run_status, start_entry.duration_s, final_entry.run_status) == (
        "STARTED",
        None,
        "SUCCESS",
    )
    assert final_entry.duration_s > 0 and final_entry.logged_at > start_entry.logged_at
    reason = "No mapping found for type 'Gender' with source ID '9'."
    assert json.loads(final_entry.details) == {
        "item_counts": {"synced_items": 1, "failed_items": 0, "skipped_items": 1}
    }
    items = rows_of(
        env.store.table("sync_log_details").filter(f"log_id = {final_entry.log_id}"),
        "details",
    )
    empty_details = {"synced_items": [], "failed_items": [], "skipped_items": []}
    assert [json.loads(details) for details, in items] == [
        empty_details | {"synced_items": ["'سارا نمونه' (PK: m1)"]},
        empty_details
        | {
            "skipped_items": [
                {"item": "'سارا None' (PK: m2)", "reason": reason, "action": "CREATE"}
            ]
        },
    ]


@pytest.mark.parametrize("size", [5, 5000])
def test_runs_of_any_size_are_logged_consistently_and_searchable_by_item(site, size):
    keys = [f"{n:036d}" for n in range(size)]
    env = site(
        id_mappings=mappings(),
        services=[SERVICE | {"service_vid": key, "unit_ref": 9} for key in keys[1:]]
        + [SERVICE],
        api_responses=[
            make_api_response("services", "s1", "create", {"message": "Down"}, 503)
        ],
    )
    env.run(sync_products)
    env.run(sync_products)
    assert rows_of(env.store.table("sync_log_details").groupBy("log_id").count()) == [
        (2, size),
        (4, size - 1),
    ]
    assert rows_of(env.run(run_history), "failed_items", "skipped_items") == [
        (0, size - 1),
        (1, size - 1),
    ]
    assert rows_of(env.run(repeat_failures), "runs", "skipped_runs") == [(2, 2)] * (
        size - 1
    )
    [result] = env.run(
        explorer_search, searches=[("sync_log", "details", "API Error (5")]
    ).collect()
    assert result.row_id == 2 and "API Error (503): Down" in result.cell_text


def test_batch_limited_run_preserves_pending_requests_of_other_groups(site):
    env = site(
        id_mappings=mappings(), services=[SERVICE, SERVICE | {"service_vid": "s2"}]
    )
    env.run(sync_products)
    env.add(
        "api_responses",
        make_api_response("services", "s2", "create", {"id": 602}, response_id=1),
    )
    env.add("services", SERVICE | {"idd": 3, "service_vid": "s2", "price": 950})
    assert rows_of(env.run(sync_products, batch_size=1), "service_vid") == [("s1",)]
    env.run(sync_products)
    assert env.states("services")[1:] == [("SYNCED", None, 602), (None, None, None)]
    env.run(sync_products)
    assert env.requests("outbox/sync_products")["s2", "edit"]["sellPrice"] == 950


def test_late_follow_up_response_is_not_matched_to_next_version(site):
    env = site(
        id_mappings=mappings(),
        memberships=[SYNCED_MEMBER, MEMBER | {"wallet": 1}],
        api_responses=[make_api_response("memberships", "m1", "edit", {})],
    )
    assert rows_of(env.run(sync_contacts), "outcome") == [("SYNCED",)]
    env.add(
        "api_responses",
        make_api_response("memberships", "m1", "custom_fields", True, response_id=2),
    )
    env.add("memberships", MEMBER | {"idd": 3, "wallet": 999})
    env.run(sync_contacts)
    env.add(
        "api_responses",
        make_api_response("memberships", "m1", "edit", {}, response_id=3),
    )
    assert rows_of(env.run(sync_contacts), "idd", "outcome") == [(3, "SYNCED")]
    [field] = env.requests("outbox/sync_contacts")["m1", "custom_fields"][
        "customFieldDtos"
    ]
    assert field["longValue"] == 999


def test_contacts_are_assigned_only_to_last_logged_in_user(site):
    user_responses = [
        make_lookup_response("current_user", {"id": 7}),
        make_lookup_response("current_user", {"id": 8}),
    ]
    members = [
        MEMBER,
        MEMBER | {"person_vid": "p2", "member_vid": "m2", "target_id": 500},
    ]
    env = site(
        id_mappings=mappings(), memberships=members, lookup_responses=user_responses
    )
    for _ in range(2):
        assert rows_of(env.run(assign_contact_owner)) == [
            ("p1", 1, "create", None, 8),
            ("p2", 2, "edit", 500, 8),
        ]
    env.run(sync_contacts)
    assert {
        body["ownerUserID"] for body in env.requests("outbox/sync_contacts").values()
    } == {8}

    env.add(
        "lookup_responses",
        make_lookup_response("current_user", {"message": "Down"}, 503, lookup_id=3),
    )
    assert (
        env.run(assign_contact_owner).isEmpty() and env.requests("contact_outbox") == {}
    )
    assert (
        rows_of(env.store.table("sync_log"), "log_id", "run_status")[-1][1] == "FAILURE"
    )
    assert env.states("memberships") == [(None, None, None), (None, None, 500)]


def make_accepted_service_sale_tables() -> dict[str, list[dict]]:
    responses = [
        make_api_response("service_invoices", "v1", "create", {"id": 700}),
        make_api_response("service_invoices", "v1", "confirm", True),
    ]
    invoice = SERVICE_INVOICE | {"service_title": "Yoga"}
    return make_accepted_sale_tables() | {
        "service_invoices": [invoice],
        "api_responses": responses,
    }


@pytest.mark.parametrize(
    "change", INACTIVE_TRIGGER_CASES.values(), ids=INACTIVE_TRIGGER_CASES
)
def test_no_service_deal_without_an_active_trigger(site, change):
    env = site(**make_accepted_service_sale_tables() | change)
    assert env.run(create_service_deals).isEmpty()
    assert env.requests("outbox/deals_of_service_invoices") == {}


def test_service_sale_creates_exactly_one_deal(site):
    env = site(**make_accepted_service_sale_tables())
    env.run(create_service_deals)
    deal = env.requests("outbox/deals_of_service_invoices")["v1", "deal"]
    assert {name: value for name, value in deal.items() if value != []} == {
        "title": "فرصت فروش برای محصول: Yoga - از فاکتور شماره: خدمات",
        "amount": 1800,
        "funnelLevelID": 5,
        "personContectIDs": [500],
        "productIDs": [600],
        "ownerUserID": 31,
        "description": "Automatically generated from source invoice VID: v1",
    }
    env.add(
        "api_responses",
        make_api_response("service_invoices", "v1", "deal", 801, response_id=9),
    )
    assert rows_of(env.run(create_service_deals), "deal_id") == [(801,)]
    assert env.run(create_service_deals).isEmpty()
    assert rows_of(
        env.store.table("deal_links"), "invoice_vid", "item_key", "deal_id"
    ) == [("v1", "v1", 801)]
