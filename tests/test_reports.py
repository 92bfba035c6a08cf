"""Tests for previews and reports, compared with hand-computed expected rows."""

from datetime import date, datetime

from hamgam.plans.admin.mappings import faulty_mappings, save_mappings
from hamgam.plans.reports.reconciliation import missed_deals, stray_crm_records
from hamgam.plans.reports.records import latest_records
from hamgam.plans.reports.runs import run_log_pages
from hamgam.plans.sync.crm_lists import organization_bank_accounts
from hamgam.plans.sync.cycle import preview_sync_outcomes
from hamgam.plans.sync.duplicates import dedupe_members, duplicate_decisions
from hamgam.plans.sync.exchange import resume_open_calls
from tests.club import (
    INVOICE_HEADER,
    INVOICE_ITEM,
    MEMBER,
    RECEIPT,
    SERVICE,
    SYNCED_SERVICE,
    make_accepted_sale_tables,
    mappings,
)
from tests.helpers import (
    assert_same_rows,
    make_mapping_rows,
    make_api_response,
    rows_of,
)


def test_duplicate_decisions_include_every_version_of_duplicate_member(site):
    duplicate = MEMBER | {"mobile": "0900"}
    survivor = duplicate | {"person_vid": "p2", "member_vid": "m2"}
    env = site(
        memberships=[MEMBER | {"fetch_status": "SYNCED"}, survivor, duplicate],
        invoice_headers=[
            INVOICE_HEADER | {"person_ref": "m2", "issue_date": date(2025, 1, 2)}
        ],
    )
    decision = (3, None, "phone number", "0900", 2, "m2", datetime(2025, 1, 2), False)
    assert rows_of(env.run(duplicate_decisions)) == [
        (1, "m1", "SYNCED", *decision),
        (3, "m1", None, *decision),
    ]


def test_duplicate_decisions_match_rows_flagged_by_deduplication(spark, table_sets):
    flagged_df = (
        dedupe_members(spark, table_sets["sample"])
        .select("idd", "duplicate_by")
        .dropna()
    )
    assert_same_rows(
        duplicate_decisions(spark, table_sets["sample"]).select("idd", "duplicate_by"),
        flagged_df,
    )


def test_faulty_mappings_validates_all_mappings_used_by_jobs(site):
    mapping_rows = make_mapping_rows(
        Gender={"0": "", "1": "two"},
        Organization={"north": "21", "nort": "21"},
        BankAccount={"21": "8l", "22": "82"},
        Defaults={"HostWarehouseID": "main"},
        ProductUnit={"1": "11"},
        ProductCategory={"gear": "54"},
        SystemSettings={"InvoicePersonLookupKey": "member_vid"},
    )
    env = site(
        id_mappings=mapping_rows,
        memberships=[MEMBER],
        services=[SERVICE],
        invoice_headers=[INVOICE_HEADER, INVOICE_HEADER],
    )
    assert rows_of(env.run(faulty_mappings)) == [
        ("BankAccount", "21", "8l", 2, "not an integer"),
        ("Defaults", "HostWarehouseID", "main", 2, "not an integer"),
        ("Gender", "0", "", 0, "empty"),
        ("Gender", "1", "two", 1, "not an integer"),
        ("Organization", "nort", "21", 0, "unused"),
    ]


def test_save_mappings_preserves_numeric_literals_verbatim(site):
    body = r"""{"mappings": [{"source_id": 1.50, "source_name": "1.0 \"2.0\"", "target_value": 12345678.0},
                             {"source_id": -1E2, "source_name": "\\", "target_value": 7}]}"""
    env = site(
        operator_requests=[
            {"request_type": "save_mappings", "subject": "ProductUnit", "body": body}
        ]
    )
    assert rows_of(
        env.run(save_mappings), "source_id", "source_name", "target_value"
    ) == [
        ("-1E2", "\\", "7"),
        ("1.50", '1.0 "2.0"', "12345678.0"),
    ]


def test_preview_counts_outcomes_per_job_without_writing_state(site):
    receipts = [
        RECEIPT,
        RECEIPT | {"receipt_vid": "r2"},
        RECEIPT | {"receipt_vid": "r3", "person_ref": "nobody"},
    ]
    env = site(**make_accepted_sale_tables(), receipts=receipts)
    assert rows_of(env.run(preview_sync_outcomes)) == [
        ("sync_receipts", "create", "FAILED", "contact", 1),
        ("sync_receipts", "create", "WAITING", "create", 2),
        ("sync_store_invoices", "create", "SYNCED", None, 1),
    ]
    assert not env.store.state.exists()


def test_organizations_are_listed_with_their_open_invoices_and_accounts(site):
    branch_by_invoice = {
        "h1": "north",
        "h2": "annex",
        "h3": "annex",
        "h4": "south",
        "h5": "unmapped",
    }
    env = site(
        id_mappings=mappings(
            Organization={"north": "21", "annex": "021", "south": "22", "closed": "23"}
        ),
        invoice_headers=[
            {"invoice_vid": key, "organization_vid": branch}
            for key, branch in branch_by_invoice.items()
        ],
    )
    assert rows_of(env.run(organization_bank_accounts)) == [
        (21, 2, 3, 81),
        (22, 1, 1, None),
    ]


def test_detects_create_calls_that_may_have_orphaned_crm_records(site):
    responses = [
        make_api_response("services", "s1", "create", {"id": 599}),
        make_api_response("services", "s1", "create", {"id": 600}),
        make_api_response("services", "s2", "create", None, None, net_error="timeout"),
        make_api_response("services", "s2", "create", {"message": "No"}, 400),
        make_api_response("receipts", "r1", "create", {"addedIncomes": []}),
        make_api_response("receipts", "r2", "create", {"error": "Period is closed"}),
    ]
    env = site(
        services=[SYNCED_SERVICE, SERVICE | {"service_vid": "s2"}],
        api_responses=responses,
    )
    assert rows_of(env.run(stray_crm_records)) == [
        (1, "services", "s1", 599, "unrecorded id", False),
        (3, "services", "s2", None, "timed out", True),
        (5, "receipts", "r1", None, "no id", False),
    ]


def test_sales_without_a_deal_are_listed_with_the_cause(site):
    line_items = [
        INVOICE_ITEM | {"item_vid": key}
        for key in ("linked", "opened", "refused", "forgotten")
    ]
    tables = {
        "invoice_headers": [INVOICE_HEADER | {"fetch_status": "SYNCED"}],
        "invoice_items": [
            *line_items,
            INVOICE_ITEM | {"item_vid": "free", "unit_price": None},
            INVOICE_ITEM | {"invoice_vid": "unsynced"},
        ],
        "deal_links": [{"invoice_vid": "h1", "item_key": "linked"}],
        "api_responses": [
            make_api_response("invoice_items", "opened", "deal", 8),
            make_api_response("invoice_items", "refused", "deal", 0),
        ],
    }
    assert rows_of(
        site(**make_accepted_sale_tables() | tables).run(missed_deals),
        "item_key",
        "product_id",
        "cause",
    ) == [
        ("forgotten", 600, "never sent"),
        ("free", 600, "no price"),
        ("opened", 600, "link missing"),
        ("refused", 600, "refused"),
    ]


def test_current_tables_contain_latest_version_of_each_record(site):
    env = site(
        services=[
            SYNCED_SERVICE,
            SERVICE | {"price": 950},
            SERVICE | {"service_vid": None},
        ]
    )
    env.run(latest_records)
    assert rows_of(env.written("current/services"), "service_vid", "idd", "price") == [
        ("s1", 2, 950)
    ]


def test_open_calls_report_is_overwritten_on_each_run(site):
    env = site(invoice_headers=[INVOICE_HEADER])
    env.run(resume_open_calls)
    env.add(
        "api_responses",
        make_api_response(
            "invoice_headers", "h1", "create", {"id": 700}, response_id=1
        ),
    )
    env.run(resume_open_calls)
    assert rows_of(env.written("reports/open_calls")) == [
        ("invoice_headers", "h1", "h1", "confirm", 700)
    ]


def test_run_log_formats_timestamps_in_requested_time_zone(site):
    env = site(sync_log=[{"logged_at": datetime(2025, 3, 20, 21, 5)}])
    assert rows_of(env.run(run_log_pages), "shown_time") == [
        ("Thu, Mar 20, 2025 at 09:05 PM UTC",)
    ]
    tehran_log_df = env.run(run_log_pages, time_zone="Asia/Tehran")
    assert rows_of(tehran_log_df, "shown_time") == [
        ("Fri, Mar 21, 2025 at 12:35 AM Asia/Tehran",)
    ]
