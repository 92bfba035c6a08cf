"""Tests for table ingestion from extracts, legacy layouts and a database."""

import json
import logging
import uuid
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hamgam.plans.sync.products import sync_products
from hamgam.sources.extracts import load_extracts, read_quarantine
from hamgam.sources.store import Store
from hamgam.tables import SOURCE_TABLES, names
from tests.club import SERVICE, mappings
from tests.helpers import (
    SyncEnvironment,
    assert_same_rows,
    make_api_response,
    rows_of,
    read_rows,
)

TABLES = names(SOURCE_TABLES)


@pytest.fixture
def bare_site(spark, tmp_path) -> SyncEnvironment:
    (tmp_path / "data").mkdir()
    return SyncEnvironment(spark, str(tmp_path / "data"), str(tmp_path / "state"))


def write_extract(table_dir: Path, lines: list[str]) -> None:
    table_dir.mkdir(parents=True)
    (table_dir / "part-0.jsonl").write_text("\n".join(lines), encoding="utf-8")


def test_load_extracts_preserves_values_and_deduplicates(
    spark, bare_site, table_sets, tmp_path
):
    source_dir = table_sets["awkward"]
    for table in TABLES:
        lines = [
            json.dumps(row, default=str, ensure_ascii=False)
            for row in read_rows(source_dir, table)
        ]
        write_extract(tmp_path / "extracts" / table, lines + lines[:3])
    for _ in range(2):
        bare_site.run(load_extracts, extract_dir=str(tmp_path / "extracts"))
    for table in TABLES:
        assert_same_rows(
            bare_site.store.table(table), Store(spark, source_dir).table(table)
        )


def test_malformed_lines_are_quarantined_verbatim(bare_site, tmp_path):
    # Synthetic malformed records.
    malformed = [
        '{"idd": 2',
        '{"idd": 3} x',
        '{"idd": 4}}',
        "{'idd': 5}",
        '{"idd": 6, "price": "dear"}',
        '[{"idd": 7}]',
        "{}",
        "null",
        '{"idd":8},"x":1',
        '{"idd":9},{"idd":10}',
        '{"idd":11}],"x":[1',
    ]
    write_extract(
        tmp_path / "extracts" / "services", ['{"idd": 1, "title": "ab"}', *malformed]
    )
    for _ in range(2):
        totals_df = bare_site.run(load_extracts, extract_dir=str(tmp_path / "extracts"))
    assert rows_of(totals_df.filter("column_name = 'title'")) == [
        ("services", "title", 1, len(malformed), 0, 2)
    ]
    assert_same_rows(
        read_quarantine(bare_site.store, "services").select("raw_line"),
        [(line,) for line in malformed],
    )


def test_responses_from_external_delivery_tool_mark_units_synced(site, tmp_path):
    env = site(id_mappings=mappings(), services=[SERVICE])
    line = json.dumps(
        make_api_response("services", "s1", "create", {"id": 600}, response_id=1),
        default=str,
    )
    write_extract(tmp_path / "extracts" / "api_responses", [line, line])
    env.run(load_extracts, extract_dir=str(tmp_path / "extracts"))
    assert env.store.table("api_responses").count() == 1
    assert rows_of(env.run(sync_products), "outcome", "target_id") == [("SYNCED", 600)]
