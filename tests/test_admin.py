"""Tests for admin jobs: outputs, request validation and idempotency."""

import codecs
import csv
import io
import json
import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest
from hamgam.plans.admin.export import export_problem_records
from hamgam.plans.admin.mappings import (
    save_mappings,
    seed_default_mappings,
    setting_choices,
)
from hamgam.plans.admin.triggers import save_deal_triggers
from hamgam.plans.reports.dashboard import problem_record_pages
from hamgam.plans.reports.records import find_record
from hamgam.plans.reports.search import (
    explorer_search,
    list_searchable_columns,
    search_table,
)
from hamgam.plans.sync.products import sync_products
from hamgam.sources.schemas import SCHEMAS
from tests.club import TRIGGER_PRODUCT, mappings
from tests.helpers import (
    NOON,
    assert_same_rows,
    make_mapping_rows,
    rows_of,
    session_settings,
)

RECEIPTS = [
    {"receipt_vid": key, "fetch_status": status, "amount": 5}
    for key, status in [
        ("a", "FAILED"),
        ("a", "SKIPPED"),
        ("b", "FAILED"),
        (None, "SKIPPED"),
        ("c", "SYNCED"),
    ]
]


def make_admin_request(
    request_type: str,
    subject: str | None = None,
    record_key: str | None = None,
    body: object = None,
) -> dict:
    fields = {
        "request_type": request_type,
        "subject": subject,
        "record_key": record_key,
    }
    return fields | {"requested_at": NOON, "body": json.dumps(body)}


def read_export_files(env, name: str) -> list[bytes]:
    [version] = env.store.dataset(f"exports/{name}").current()
    return [
        path.read_bytes()
        for path in sorted(Path(urlparse(version.path).path).glob("*.csv"))
    ]


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (find_record, {"table": "sync_log", "key": "a"}),
        (export_problem_records, {"tables": ["sync_log"]}),
        (export_problem_records, {"statuses": ["synced"]}),
        (problem_record_pages, {"tables": ["Receipts"]}),
        (problem_record_pages, {"statuses": ["IGNORED"]}),
        (explorer_search, {"searches": [("deal_links", "item_key", "a")]}),
        (explorer_search, {"searches": [("memberships", "address", "a")]}),
        (explorer_search, {"searches": [("memberships", "mobile", "")]}),
    ],
)
def test_invalid_options_are_rejected_before_any_write(site, job, options):
    env = site()
    with pytest.raises(ValueError):
        env.run(job, **options)
    assert not Path(env.state_dir).exists()


def test_searchable_columns_exist_and_are_sorted(site):
    columns_by_table = dict(site().run(list_searchable_columns).collect())
    assert list(columns_by_table) == sorted(columns_by_table)
    for table, columns in columns_by_table.items():
        assert columns == sorted(set(columns) & set(SCHEMAS[table].names))


def test_paginated_search_returns_full_rows(site):
    search = {"table": "receipts", "column": "fetch_status", "pattern": "I%ED"}
    page_df = site(receipts=RECEIPTS).run(search_table, **search, page=2, page_size=3)
    assert rows_of(page_df, "idd", "amount", "page", "total", "pages") == [
        (4, 5, 2, 4, 2)
    ]


def test_problem_records_paginate_by_page_number_or_cursor(site):
    env = site(receipts=RECEIPTS)
    page_df = env.run(
        problem_record_pages,
        statuses=["failed"],
        first_page=2,
        last_page=2,
        page_size=1,
    )
    assert rows_of(page_df, "idd", "list_number", "page", "total", "pages") == [
        (1, 2, 2, 2, 2)
    ]
    assert rows_of(
        env.run(problem_record_pages, statuses=["failed"], before_idd=3), "idd", "page"
    ) == [(1, 1)]


def test_every_export_file_is_spreadsheet_compatible_csv(spark, site):
    titles = ['say "hi", \\ ok', " کفش ", "two\r\nlines\r", "#1", '"', "tail\\"] * 10
    env = site(
        receipts=[{"fetch_status": "FAILED", "title": title} for title in titles]
    )
    env.run(export_problem_records, tables=["receipts"])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        lines_df = env.run(
            export_problem_records, tables=["receipts"], statuses=["Failed"]
        )
    assert rows_of(lines_df, "line_number", "idd") == [
        (n + 1, 60 - n) for n in range(60)
    ]

    files = read_export_files(env, "receipts/failed") + read_export_files(
        env, "receipts/skipped"
    )
    assert len(files) > 2 and all(
        file.startswith(codecs.BOM_UTF8 + b"idd,") for file in files
    )
    readers = [
        csv.DictReader(io.StringIO(file.decode("utf-8-sig"), newline=""))
        for file in files
    ]
    assert all(reader.fieldnames == SCHEMAS["receipts"].names for reader in readers)
    assert [row["title"] for reader in readers for row in reader] == titles[::-1]


def test_seeding_preserves_existing_rows_and_assigns_unique_ids(site):
    env = site(
        id_mappings=[
            {
                "mapping_id": 70,
                "map_type": "Gender",
                "source_id": "0",
                "target_value": "",
            }
        ]
    )
    assert env.run(seed_default_mappings).filter("seeded").count() == 13
    stored_rows = rows_of(env.store.table("id_mappings"), "mapping_id", "target_value")
    assert (
        stored_rows[0] == (70, "")
        and len({mapping_id for mapping_id, _ in stored_rows}) == 14
    )
    assert env.run(seed_default_mappings).filter("seeded").isEmpty()


def test_save_mappings_reports_changes_and_rejections_and_is_idempotent(site):
    entries = [
        {"source_id": 1, "target_value": 2.50},
        {"source_id": "2"},
        {"source_id": "4", "target_value": "14"},
    ]
    requests = [
        make_admin_request("save_mappings", "ProductUnit", body={"mappings": entries}),
        make_admin_request("save_mappings", "Colour", body={"mappings": entries}),
        make_admin_request("save_mappings", "ProductUnit", body={"mappings": "none"}),
    ]
    env = site(
        id_mappings=make_mapping_rows(ProductUnit={"1": "11", "2": "12", "3": "13"}),
        operator_requests=requests,
    )
    env.run(save_mappings)
    saved_df = env.store.table("id_mappings")
    assert rows_of(saved_df, "source_id", "target_value") == [
        ("1", "2.5"),
        ("3", "13"),
        ("4", "14"),
    ]
    assert rows_of(env.written("reports/mapping_changes")) == [
        ("deleted", 1),
        ("inserted", 1),
        ("kept", 1),
        ("updated", 1),
    ]
    assert rows_of(env.written("reports/refused_mapping_requests"), "request_id") == [
        (2,),
        (3,),
    ]
    env.run(save_mappings)
    assert_same_rows(env.store.table("id_mappings"), saved_df)


def test_invalid_trigger_list_is_rejected_and_empty_list_clears_triggers(site):
    duplicate_products = {
        "products": [{"id": 1, "title": "a"}, {"id": 1, "title": "b"}]
    }
    env = site(
        deal_triggers=[TRIGGER_PRODUCT],
        operator_requests=[
            make_admin_request("save_triggers", body=duplicate_products)
        ],
    )
    assert rows_of(env.run(save_deal_triggers), "product_id") == [(600,)]
    assert rows_of(env.written("reports/refused_trigger_requests")) == [
        (1, "a product comes twice")
    ]

    env.add(
        "operator_requests",
        make_admin_request("save_triggers", body={"products": []}) | {"request_id": 2},
    )
    env.run(save_deal_triggers)
    assert env.store.table("deal_triggers").isEmpty()


def test_new_installation_initializes_settings_without_source_tables(spark, tmp_path):
    dirs = str(tmp_path / "no data"), str(tmp_path / "state")
    seed_default_mappings(spark, *dirs)
    assert (
        save_deal_triggers(spark, *dirs).isEmpty()
        and save_mappings(spark, *dirs).count() == 14
    )
    choices_df = setting_choices(spark, *dirs).filter("size(choices) > 0")
    assert rows_of(choices_df, "target_value", "choices") == [
        ("0", ("0", "1")),
        ("member_vid", ("member_vid", "person_vid")),
    ]
