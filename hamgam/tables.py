"""Source table definitions, their keys, and row sync statuses.

A change to a business record adds a row with a larger `idd`, so keys are not unique. A row starts
with a null `fetch_status`; a sync job sets it to SYNCED, FAILED or SKIPPED and marks the
versions it replaces SUPERSEDED. Operators can requeue FAILED rows (null) or permanently
exclude SKIPPED rows (IGNORED).
"""

from dataclasses import dataclass

from hamgam.errors import InvalidRequestError

SYNCED = "SYNCED"
FAILED = "FAILED"
SKIPPED = "SKIPPED"
SUPERSEDED = "SUPERSEDED"
IGNORED = "IGNORED"
# Outcomes of a run that are reported but never stored: the rows stay pending.
WAITING = "WAITING"
RETRY = "RETRY"
# Label for a null status in reports.
PENDING = "PENDING"

PROBLEM_STATUSES = (FAILED, SKIPPED)
# Columns managed by the jobs. All others are owned by the source database.
STATE_COLUMNS = ["fetch_status", "fetch_message", "target_id"]


@dataclass(frozen=True)
class SourceTable:
    """A versioned table. Each `group_key` maps to one CRM record; API calls are made per `record_key`."""

    name: str
    record_key: str
    group_key: str


MEMBERSHIPS = SourceTable(
    "memberships", record_key="member_vid", group_key="person_vid"
)
SERVICES = SourceTable("services", record_key="service_vid", group_key="service_vid")
INVOICE_HEADERS = SourceTable(
    "invoice_headers", record_key="invoice_vid", group_key="invoice_vid"
)
INVOICE_ITEMS = SourceTable(
    "invoice_items", record_key="item_vid", group_key="item_vid"
)
SERVICE_INVOICES = SourceTable(
    "service_invoices", record_key="invoice_vid", group_key="invoice_vid"
)
RECEIPTS = SourceTable("receipts", record_key="receipt_vid", group_key="receipt_vid")

INVOICE_TABLES = (INVOICE_HEADERS, SERVICE_INVOICES)
MONEY_TABLES = (*INVOICE_TABLES, RECEIPTS)
SYNCED_TABLES = (MEMBERSHIPS, SERVICES, *MONEY_TABLES)
SOURCE_TABLES = (*SYNCED_TABLES, INVOICE_ITEMS)
SYNCED_TABLE_NAMES = tuple(table.name for table in SYNCED_TABLES)

# The business date column of each financial table.
BUSINESS_DATES = {
    INVOICE_HEADERS: "issue_date",
    SERVICE_INVOICES: "issue_date",
    RECEIPTS: "receipt_date",
}


def names(tables: tuple[SourceTable, ...]) -> list[str]:
    return [table.name for table in tables]


def source_table(
    name: str, allowed_tables: tuple[SourceTable, ...] = SOURCE_TABLES
) -> SourceTable:
    """Look up a table by name, raising `InvalidRequestError` if it is not in `allowed_tables`."""
    for table in allowed_tables:
        if table.name == name:
            return table
    raise InvalidRequestError(f"{name!r} is none of the tables {names(allowed_tables)}")


def synced_table(name: str) -> SourceTable:
    return source_table(name, SYNCED_TABLES)


def problem_status(text: str) -> str:
    """Parse FAILED or SKIPPED case-insensitively, raising `InvalidRequestError` for any other value."""
    if text.upper() not in PROBLEM_STATUSES:
        raise InvalidRequestError(
            f"{text!r} is not a problem status; choose from {PROBLEM_STATUSES}"
        )
    return text.upper()
