"""Field-level tests for the JSON payloads sent to the CRM."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from hamgam.expected import prepend_shared_ctes
from hamgam.plans.sync.contacts import (
    contact_address_updates,
    contact_create_documents,
    contact_custom_fields,
    contact_edit_documents,
)
from hamgam.plans.sync.delivery import undelivered
from hamgam.plans.sync.exchange import reissue_missing_targets, write_request_outbox
from hamgam.plans.sync.invoices import invoice_confirmations
from hamgam.plans.sync.outboxes import get_outbox
from hamgam.plans.sync.products import product_documents, resolve_product_categories
from hamgam.plans.sync.receipts import receipt_income_documents
from hamgam.plans.sync.service_invoices import service_invoice_documents
from hamgam.plans.sync.store_invoices import (
    store_invoice_documents,
    sync_store_invoices,
)
from tests.club import (
    INVOICE_HEADER,
    INVOICE_ITEM,
    MEMBER,
    RECEIPT,
    SERVICE,
    SERVICE_INVOICE,
    SYNCED_MEMBER,
    SYNCED_SERVICE,
    mappings,
)
from tests.helpers import (
    assert_same_rows,
    make_api_response,
    rows_of,
    load_duckdb_tables,
)

SENDABLE_UNITS_SQL = """-- uses: checked_contacts, checked_products, invoice_outcomes, checked_receipts
SELECT source_table, group_key, if(edited_id IS NULL, 'POST', 'PUT'), if(edited_id IS NULL, creates, edits), edited_id
FROM (SELECT *, if(source_table = 'receipts', NULL, known_id) AS edited_id FROM units)
JOIN (
    SELECT 'memberships', idd, refusal, 'Person/addLean', 'Person/editLean' FROM checked_contacts
    UNION ALL SELECT 'services', idd, refusal, 'Product/addNew', 'Product/edit' FROM checked_products
    UNION ALL SELECT 'invoice_headers', idd, refusal, 'Invoice/issue', 'Invoice/edit' FROM checked_store_invoices
    UNION ALL SELECT 'service_invoices', idd, refusal, 'Invoice/issue', 'Invoice/edit' FROM checked_service_invoices
    UNION ALL SELECT 'receipts', idd, refusal, 'OperatingIncome/addNew', NULL FROM checked_receipts
) AS checked (source_table, idd, refusal, creates, edits) USING (source_table, idd)
WHERE refusal IS NULL
"""
PERSON = {
    "name": "سارا",
    "lastName": "نمونه",
    "nationalCode": None,
    "genderID": 2,
    "acquaintionTypeID": None,
    "birthDate": None,
    "ownerUserID": 8,
    "introducerName": "",
    "workFieldIDs": [],
    "interactionTypeIDs": [],
}
INVOICE = {
    "title": "1-17",
    "invoiceType": 1,
    "personID": 500,
    "organizationID": 21,
    "ownerUserID": 31,
    "bankAccountID": 81,
    "onlinePayment": False,
    "companyIDs": [],
}
INVOICE_LINE = {
    "index": 1,
    "title": "Yoga",
    "productID": 600,
    "productType": 2,
    "productUnitID": 11,
    "hostWarehouseID": 44,
    "count": 2,
    "unitPrice": 900,
    "discountType": True,
    "discountAmount": "0",
    "discountPercent": "0",
}
TAX = {"title": "مالیات", "type": 3, "calcType": True, "percent": 9}


@pytest.fixture
def body_of(site):
    """Return a helper that builds the single request for the given rows and parses its body."""

    def build_request_body(**tables) -> dict:
        default_tables = {
            "id_mappings": mappings(),
            "memberships": [SYNCED_MEMBER],
            "services": [SYNCED_SERVICE],
        }
        [request] = (
            site(**default_tables | tables)
            .run(write_request_outbox, owner_id=8)
            .collect()
        )
        return json.loads(request.body)

    return build_request_body


def test_every_sendable_unit_has_one_request(spark, on_all_table_sets):
    def assert_matches_sql(data_dir: str) -> None:
        outbox_rows = write_request_outbox(spark, data_dir).collect()
        requests = [(*row[:4], json.loads(row.body).get("id")) for row in outbox_rows]
        assert_same_rows(
            requests,
            load_duckdb_tables(data_dir)
            .sql(prepend_shared_ctes(SENDABLE_UNITS_SQL))
            .fetchall(),
        )

    on_all_table_sets(assert_matches_sql)


def test_rerun_overwrites_partitioned_outbox(site):
    env = site(
        id_mappings=mappings(),
        memberships=[MEMBER],
        services=[SERVICE | {"target_id": 600}],
    )
    env.run(write_request_outbox)
    requests_df = env.run(write_request_outbox)
    assert requests_df.count() == 2
    assert {Path(file).parent.name for file in requests_df.inputFiles()} == {
        "http_method=POST",
        "http_method=PUT",
    }


def test_contact_create_payload(body_of):
    details = {
        "mobile": "0900",
        "landline": "",
        "address": "Main st",
        "birthday": "1375/03/15",
        "wallet": 0,
    }
    body = body_of(
        memberships=[
            MEMBER
            | details
            | {"recognition_method": "friend", "membership_date": "1402-5-10"}
        ]
    )
    base_field = {"discriminator": "PersonCustomField", "delete": False}
    wallet_field = {
        "$type": "LongCustomField",
        "customFieldType": "LongCustomField",
        "longValue": 0,
    }
    membership_date_field = {
        "$type": "DateTimeFieldSetting",
        "customFieldType": "DateTimeCustomField",
        "dateValue": "2023-08-01T00:00:00",
    }
    assert body == PERSON | {
        "acquaintionTypeID": 41,
        "birthDate": "1996-06-04T00:00:00",
        "mobiles": ["0900"],
        "phones": [],
        "addresses": [{"cityID": 7, "address": "Main st"}],
        "customFields": [
            base_field
            | wallet_field
            | {"key": "wallet", "customName": "موجودی کیف پول"},
            base_field
            | membership_date_field
            | {"key": "registerationDate", "customName": "تاریخ عضویت"},
        ],
        "isMinData": False,
        **dict.fromkeys(
            [
                "relatedCompanies",
                "emails",
                "webs",
                "faxes",
                "companyPartners",
                "personPartners",
            ],
            [],
        ),
    }


def test_contact_edit_inherits_only_id_from_older_version(body_of):
    body = body_of(
        memberships=[
            SYNCED_MEMBER | {"national_code": "123"},
            MEMBER | {"member_vid": "m2", "mobile": "0900"},
        ]
    )
    assert body == PERSON | {
        "id": 500,
        "contactLabelPriority": 1,
        "supportLevelID": None,
    }


def test_product_payload(body_of):
    assert body_of(services=[SERVICE | {"product_code": 12, "target_id": 1}]) == {
        "title": "Yoga",
        "categoryID": 51,
        "type": 3,
        "unitID": 11,
        "sellPrice": 900,
        "abbreviationCode": "12",
        "initialBuyPrice": 0,
        "endPrice": 0,
    }


def test_store_invoice_create_payload(body_of):
    header = INVOICE_HEADER | {
        "tax_percent": Decimal("9.5"),
        "addition_deduction": Decimal("-1000.90"),
    }
    second_item = {
        "idd": 9,
        "item_vid": "l2",
        "quantity": 0,
        "discount": Decimal("50.5"),
    }
    body = body_of(
        invoice_headers=[header],
        invoice_items=[
            INVOICE_ITEM | second_item,
            INVOICE_ITEM,
            INVOICE_ITEM | {"is_delete": False},
        ],
    )
    assert body == INVOICE | {
        "date": "12_30_1403 00:00",
        "personIDs": [],
        "items": [
            INVOICE_LINE,
            INVOICE_LINE
            | {"index": 2, "count": 1, "discountType": False, "discountAmount": "50"},
        ],
        "additionDeductions": [
            TAX,
            {"title": "کسورات", "type": 2, "calcType": False, "amount": 1000},
        ],
    }
    assert isinstance(body["additionDeductions"][1]["amount"], int)


def test_service_invoice_edit_payload(body_of):
    invoice = SERVICE_INVOICE | {
        "target_id": 700,
        "service_title": "Yoga",
        "tax_percent": Decimal(9),
    }
    assert body_of(service_invoices=[invoice]) == INVOICE | {
        "id": 700,
        "date": "01_01_1404 09:05",
        "EditedItems": [INVOICE_LINE],
        "NewItems": [],
        "DeletedItemIDs": [],
        "additionDeductions": [TAX],
    }


def test_cheque_is_recorded_as_single_cash_payment(body_of):
    cheque = {
        "pay_method": "چک",
        "bank_name": "melli",
        "cheque_number": "77",
        "cheque_date": date(2025, 4, 1),
    }
    payment = {
        "accountID": 62,
        "amount": 1800,
        "amountInWord": "یک هزار و هشتصد",
        "date": "12_30_1403 00:00",
        "description": "Title: Fee | Payment Method: چک | Bank: melli | Cheque No: 77 | Cheque Date: 2025-04-01",
    }
    assert body_of(receipts=[RECEIPT | cheque]) == {
        "personID": 500,
        "description": "Fee",
        "paymentType": True,
        "walletCharge": True,
        "invoices": [],
        "cashPayments": [payment],
        "checkPayments": [],
    }


def test_documents_are_written_separately_from_outboxes(site):
    env = site(id_mappings=mappings(), memberships=[MEMBER])
    env.run(contact_create_documents, owner_id=8)
    assert env.requests("documents/contact_create")["m1", "create"]["ownerUserID"] == 8
    assert not Path(env.state_dir, "outbox").exists()


def test_custom_fields_are_updated_only_for_existing_contacts_with_values(site):
    members = [
        {
            "person_vid": "with",
            "member_vid": "with",
            "target_id": 5,
            "job_post": "Coach",
        },
        {
            "person_vid": "without",
            "member_vid": "without",
            "target_id": 6,
            "job_post": "",
        },
        {"person_vid": "new", "member_vid": "new", "job_post": "Coach"},
    ]
    env = site(memberships=members)
    env.run(contact_custom_fields)
    [update] = env.requests("documents/contact_custom_fields").values()
    assert [field["stringValue"] for field in update.pop("customFieldDtos")] == [
        "Coach"
    ]
    assert update == {"entityId": 5, "fieldType": 1, "place": 4}


def test_address_missing_from_crm_is_reported(site):
    members = [
        {"person_vid": key, "member_vid": key, "target_id": 5, "address": "Main st"}
        for key in ("has", "lacks")
    ]
    responses = [
        make_api_response("memberships", "has", "edit", {"addresses": [{"id": 9}]}),
        make_api_response("memberships", "lacks", "edit", {}),
    ]
    env = site(id_mappings=mappings(), memberships=members, api_responses=responses)
    env.run(contact_address_updates)
    assert env.requests("documents/contact_addresses") == {
        ("has", "address"): {"id": 9, "cityID": 7, "address": "Main st"},
    }
    assert rows_of(env.written("reports/unsendable_addresses"), "person_vid") == [
        ("lacks",)
    ]


def test_category_requests_are_deduplicated_and_created_categories_are_listed(site):
    services = [
        SERVICE | {"service_vid": str(n), "service_group": title}
        for n, title in enumerate(["new", "new", "made"])
    ]
    env = site(
        id_mappings=mappings(),
        services=services,
        api_responses=[make_api_response("services", "made", "category", {"id": 52})],
    )
    env.run(resolve_product_categories)
    assert env.requests("outbox/categories") == {
        ("new", "category"): {"title": "new", "parentID": 0}
    }
    assert rows_of(env.run(resolve_product_categories)) == [
        ("made", 1, "existing", 52),
        ("new", 2, "to create", None),
    ]


def test_only_unconfirmed_invoices_are_queued(site):
    responses = [
        make_api_response("invoice_headers", key, "create", {"id": 700})
        for key in ("draft", "done")
    ]
    env = site(
        api_responses=[
            *responses,
            make_api_response("invoice_headers", "done", "confirm", True),
        ]
    )
    env.run(invoice_confirmations)
    confirmation = {"invoiceIDs": [700], "status": 3, "sellDate": "12_30_1403 12:00"}
    assert env.requests("outbox/confirmations") == {("draft", "confirm"): confirmation}


def test_records_missing_from_crm_are_reissued_without_id(site):
    env = site(
        id_mappings=mappings(),
        memberships=[SYNCED_MEMBER],
        services=[SERVICE | {"target_id": 600}],
        invoice_headers=[INVOICE_HEADER | {"target_id": 700}],
        invoice_items=[INVOICE_ITEM],
        api_responses=[
            make_api_response("services", "s1", "edit", {}, 404),
            make_api_response("invoice_headers", "h1", "edit", {}, 404),
        ],
    )
    env.run(reissue_missing_targets)
    reissued = env.requests("outbox/reissued")
    assert set(reissued) == {("s1", "create"), ("h1", "create")}
    assert not any("id" in body for body in reissued.values())
    assert reissued["h1", "create"]["items"] == [INVOICE_LINE]


def test_reissued_record_failing_validation_is_held_and_not_delivered(site):
    not_found_response = make_api_response("services", "s1", "edit", {}, 404)
    env = site(
        id_mappings=mappings(ProductUnit={}),
        services=[SERVICE | {"target_id": 600}],
        api_responses=[not_found_response],
    )
    assert rows_of(env.run(reissue_missing_targets)) == [
        ("services", "s1", 600, None, "to send", "ProductUnit")
    ]
    queued_df = get_outbox(env.store, "reissued").read()
    assert rows_of(queued_df, "record_key", "call_type", "held_by", "body") == [
        ("s1", "create", "ProductUnit", None)
    ]
    assert undelivered(env.store).isEmpty()


def test_large_invoice_is_queued_without_truncation(site):
    n_lines = 100_001
    env = site(
        id_mappings=mappings(),
        memberships=[SYNCED_MEMBER],
        services=[SYNCED_SERVICE],
        invoice_headers=[INVOICE_HEADER | {"target_id": 700}],
        invoice_items=[
            INVOICE_ITEM | {"idd": 30 * n, "unit_price": n}
            for n in reversed(range(n_lines))
        ],
        api_responses=[make_api_response("invoice_headers", "h1", "edit", {}, 404)],
    )
    expected = [INVOICE_LINE | {"index": n + 1, "unitPrice": n} for n in range(n_lines)]
    for job, name in [
        (sync_store_invoices, "sync_store_invoices"),
        (reissue_missing_targets, "reissued"),
    ]:
        env.run(job)
        items_match = (
            env.requests(f"outbox/{name}")["h1", "create"]["items"] == expected
        )
        assert items_match


def test_preview_documents_match_outbox_requests(site):
    env = site(
        id_mappings=mappings(),
        memberships=[MEMBER | {"target_id": 500}],
        services=[SERVICE | {"target_id": 600}],
        invoice_headers=[INVOICE_HEADER],
        invoice_items=[INVOICE_ITEM],
        service_invoices=[SERVICE_INVOICE],
        receipts=[RECEIPT],
    )
    preview_jobs = {
        "contact_edit": contact_edit_documents,
        "products": product_documents,
        "store_invoices": store_invoice_documents,
        "service_invoices": service_invoice_documents,
        "incomes": receipt_income_documents,
    }
    preview_documents = {}
    for name, job in preview_jobs.items():
        env.run(job)
        preview_documents |= env.requests(f"documents/{name}")
    env.run(write_request_outbox)
    assert len(preview_documents) == 5 and preview_documents == env.requests(
        "request_outbox"
    )
