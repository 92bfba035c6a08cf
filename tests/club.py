"""Synthetic club data with one fully mapped record of each type, and a fake CRM."""

import json
import zlib
from datetime import date, datetime
from decimal import Decimal

from hamgam.sources.crm import CrmConfig
from tests.helpers import NOON, make_mapping_rows, make_api_response

MAPPINGS = {
    "SystemSettings": {"DealCreationEnabled": "1"},
    "Defaults": {
        "HostWarehouseID": "44",
        "DefaultCityID": "7",
        "DefaultReceiptAccountID": "61",
    },
    "Gender": {"0": "1", "1": "2"},
    "RecognitionMethods": {"friend": "41"},
    "ProductType": {"1": "1", "2": "3"},
    "ProductUnit": {"1": "11"},
    "ProductCategory": {"classes": "51"},
    "Organization": {"north": "21"},
    "BankAccount": {"21": "81"},
    "CreatorUser": {"ali": "31"},
    "ReceiptAccount": {"melli": "62"},
}
MEMBER = {
    "person_vid": "p1",
    "member_vid": "m1",
    "first_name": "سارا",
    "last_name": "نمونه",
    "gender": 1,
}
SERVICE = {
    "service_vid": "s1",
    "title": "Yoga",
    "service_group": "classes",
    "product_type": 2,
    "unit_ref": 1,
    "price": 900,
}
_BASE_INVOICE = {
    "title": "1-17",
    "person_ref": "m1",
    "organization_vid": "north",
    "creator_vid": "ali",
}
_BASE_ITEM = {"product_vid": "s1", "quantity": 2, "unit_ref": 1, "product_type": 2}
INVOICE_HEADER = _BASE_INVOICE | {"invoice_vid": "h1", "issue_date": date(2025, 3, 20)}
INVOICE_ITEM = _BASE_ITEM | {
    "invoice_vid": "h1",
    "item_vid": "l1",
    "title": "Yoga",
    "unit_price": 900,
}
SERVICE_INVOICE = (
    _BASE_INVOICE
    | _BASE_ITEM
    | {
        "invoice_vid": "v1",
        "issue_date": datetime(2025, 3, 21, 9, 5),
        "unit_price": Decimal("900.75"),
    }
)
RECEIPT = {
    "receipt_vid": "r1",
    "person_ref": "p1",
    "title": "Fee",
    "amount": 1800,
    "receipt_date": date(2025, 3, 20),
}
TRIGGER_PRODUCT = {
    "product_id": 600,
    "product_title": "Yoga",
    "added_on": NOON,
    "funnel_level_id": 5,
}

SYNCED_MEMBER = MEMBER | {"fetch_status": "SYNCED", "target_id": 500}
SYNCED_SERVICE = SERVICE | {"fetch_status": "SYNCED", "target_id": 600}


def mappings(**overrides: dict) -> list[dict]:
    return make_mapping_rows(**MAPPINGS | overrides)


def make_unsynced_tables() -> dict[str, list[dict]]:
    """Build tables with no records sent or lookups fetched, and a service category that is new to the CRM."""
    return {
        "id_mappings": mappings(ProductCategory={}, BankAccount={}),
        "memberships": [MEMBER | {"address": "Old street"}],
        "services": [SERVICE],
        "invoice_headers": [INVOICE_HEADER],
        "invoice_items": [INVOICE_ITEM],
        "service_invoices": [SERVICE_INVOICE],
        "receipts": [RECEIPT],
        "deal_triggers": [TRIGGER_PRODUCT],
    }


def make_accepted_sale_tables() -> dict[str, list[dict]]:
    """Build tables with a shop invoice for a trigger product, accepted and confirmed by the CRM."""
    responses = [
        make_api_response("invoice_headers", "h1", "create", {"id": 700}),
        make_api_response("invoice_headers", "h1", "confirm", True),
    ]
    return {
        "id_mappings": mappings(),
        "memberships": [SYNCED_MEMBER],
        "services": [SYNCED_SERVICE],
        "invoice_headers": [INVOICE_HEADER],
        "invoice_items": [INVOICE_ITEM],
        "deal_triggers": [TRIGGER_PRODUCT],
        "api_responses": responses,
    }


def make_accepting_crm() -> CrmConfig:
    """Return the config for a fake CRM that accepts every request, with dummy credentials and a dummy token."""

    def transport(method, url, body, headers, timeout):
        endpoint = url.removeprefix("crm://api/")
        record_id = json.loads(body or "{}").get(
            "id", 1000 + zlib.crc32(body.encode()) % 1000
        )
        responses = {
            "login": {"access_token": "made-up"},
            "User/getUserByToken": {"id": 8},
            "ProductCategory/getList?parentID=0": [
                {"id": 53, "title": "drinks"},
                {"id": 54, "title": ""},
                {"id": 55},
            ],
            "InvoiceSetting/getByOrganizationID?organizationID=21": {
                "defaultBankAccountID": 81
            },
            "Product/addNew": {"id": 600},
            "Person/editLean": {"id": record_id, "addresses": [{"id": 9}]},
            "OperatingIncome/addNew": {
                "error": None,
                "addedIncomes": [{"id": record_id}],
            },
            "Negotiation/AddNew": record_id,
        }
        return 200, json.dumps(responses.get(endpoint, {"id": record_id}))

    return CrmConfig(
        "crm://api/",
        "crm://api/login",
        {"password": "made-up"},
        transport,
        connections=2,
    )
