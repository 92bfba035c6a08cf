"""Reference implementation of the nightly sync as plain DuckDB UPDATE statements, used to verify the sync cycles."""

from collections.abc import Callable

from hamgam.expected import prepend_shared_ctes, expected_sql
from hamgam.plans.sync.cycle import SYNC_JOBS
from hamgam.plans.sync.job import SyncJob
from hamgam.sources.schemas import SCHEMAS
from hamgam.tables import (
    MEMBERSHIPS,
    SOURCE_TABLES,
    STATE_COLUMNS,
    SYNCED_TABLES,
    SourceTable,
)

ALL_ROWS_SQL = """-- uses: synced_rows
SELECT source_table, idd, record_key, fetch_status, target_id, in_scope FROM synced_rows
"""
UNITS_SQL = prepend_shared_ctes("-- uses: units\nFROM units")
RESPONSES_SQL = prepend_shared_ctes("-- uses: answers\nFROM answers")
# Temporarily added to a row's target ID so that even the placeholder ID 1 is treated as a known ID.
ID_OFFSET = 10**15


def judge(tables, job: type[SyncJob]) -> None:
    tables.execute(f"CREATE OR REPLACE TABLE outcomes AS {expected_sql(job.job_id)}")


def record_outcomes(tables, table: SourceTable) -> None:
    """Apply `outcomes` to the source table with in-place updates, recording each row's `effect`."""
    tables.execute(
        f"CREATE OR REPLACE TABLE scope AS FROM ({prepend_shared_ctes(ALL_ROWS_SQL)}) WHERE source_table = '{table.name}'"
    )
    tables.execute(
        f"ALTER TABLE {table.name} ADD COLUMN IF NOT EXISTS effect VARCHAR DEFAULT 'none'"
    )
    join_condition = f"t.{table.group_key} = o.{table.group_key} AND t.{table.record_key} IS NOT NULL"
    tables.execute(
        f"""UPDATE {table.name} t SET fetch_status = 'SUPERSEDED', effect = 'superseded' FROM outcomes o
        WHERE {join_condition} AND outcome IN ('SYNCED', 'FAILED') AND t.idd IN (SELECT idd FROM scope WHERE in_scope)"""
    )
    tables.execute(f"""UPDATE {table.name} t
        SET fetch_status = outcome, effect = 'processed', target_id = if(outcome = 'SKIPPED', t.target_id, o.target_id)
        FROM outcomes o
        WHERE {join_condition} AND outcome IN ('SYNCED', 'FAILED', 'SKIPPED')
          AND t.{table.record_key} = o.{table.record_key}""")


def run_nightly_sync(tables, evaluate_job: Callable = judge) -> None:
    """Run one nightly sync, saving each job's WAITING units to `waiting_<table>`."""
    tables.execute(
        f"CREATE OR REPLACE TABLE marked AS {expected_sql('dedupe_members')}"
    )
    tables.execute(
        "UPDATE memberships m SET fetch_status = d.fetch_status FROM marked d WHERE d.idd = m.idd"
    )
    for job in SYNC_JOBS:
        evaluate_job(tables, job)
        record_outcomes(tables, job.table)
        call_type = "call_type" if job.edit_call else "'create' AS call_type"
        tables.execute(f"""CREATE OR REPLACE TABLE waiting_{job.table.name} AS
            SELECT {job.table.group_key} AS group_key, {job.table.record_key} AS record_key, idd, {call_type}
            FROM outcomes WHERE outcome = 'WAITING'""")


def run_two_nightly_syncs(tables) -> None:
    run_nightly_sync(tables)
    for table in SOURCE_TABLES:
        _merge_new_rows(tables, table.name)
    for table in SYNCED_TABLES:
        tables.execute(
            f"UPDATE {table.name} SET fetch_status = NULL WHERE fetch_status = 'FAILED'"
        )
    tables.execute("CREATE TABLE first_responses AS FROM api_responses")
    created_filter = "call_type = 'category' AND returned_id IS NOT NULL"
    tables.execute(
        f"CREATE TABLE made_categories AS FROM ({RESPONSES_SQL}) WHERE {created_filter}"
    )
    run_nightly_sync(tables, _evaluate_by_version)


def get_final_state(tables) -> list[tuple]:
    return [
        row[:-1] for row in tables.sql(prepend_shared_ctes(ALL_ROWS_SQL)).fetchall()
    ]


def _merge_new_rows(tables, table_name: str) -> None:
    tables.execute(
        f"""CREATE OR REPLACE TABLE fresh AS SELECT idd, unnest(arg_max({table_name}, read_id))
        FROM next_rows WHERE source_table = '{table_name}' AND {table_name} IS NOT NULL GROUP BY idd"""
    )
    set_clause = ", ".join(
        f"{column} = f.{column}"
        for column in SCHEMAS[table_name].names[1:]
        if column not in STATE_COLUMNS
    )
    tables.execute(
        f"UPDATE {table_name} t SET {set_clause} FROM fresh f WHERE f.idd = t.idd"
    )
    tables.execute(
        f"INSERT INTO {table_name} BY NAME FROM fresh ANTI JOIN {table_name} USING (idd)"
    )


def _populate_api_responses(
    tables, table: SourceTable, versions_table: str, record_key_expr: str
) -> None:
    """Rebuild `api_responses` with only the responses for categories and each (record_key, idd) in `versions_table`."""
    tables.execute(f"""CREATE OR REPLACE TABLE api_responses AS
        WITH of_versions AS (
            SELECT r.*, 2 AS night FROM next_responses r
            UNION ALL
            SELECT r.*, w.idd, 1 FROM first_responses r JOIN waiting_{table.name} w ON w.record_key = r.record_key
        )
        SELECT r.* EXCLUDE (version_idd, night) REPLACE ({record_key_expr} AS record_key)
        FROM of_versions r JOIN {versions_table} v ON v.record_key = r.record_key AND v.idd = r.version_idd
        WHERE r.source_table = '{table.name}' AND r.call_type <> 'category'
        QUALIFY night = max(night) OVER (PARTITION BY v.idd, r.call_type)
        UNION ALL
        FROM first_responses SEMI JOIN made_categories USING (response_id)
        UNION ALL
        SELECT * EXCLUDE (version_idd) FROM next_responses ANTI JOIN made_categories USING (source_table, record_key)
        WHERE call_type = 'category'""")


def _evaluate_by_version(tables, job: type[SyncJob]) -> None:
    """Run the job's single-night SQL on the responses for each unit's version, then restore the source table."""
    table_name = job.table.name
    group_key = job.table.group_key
    tables.execute(f"CREATE OR REPLACE TABLE as_stored AS FROM {table_name}")
    tables.execute(
        f"CREATE OR REPLACE TABLE due AS FROM ({UNITS_SQL}) WHERE source_table = '{table_name}'"
    )
    _populate_api_responses(
        tables, job.table, f"waiting_{table_name}", "v.idd::VARCHAR"
    )
    tables.execute(
        f"""UPDATE {table_name} t SET target_id = a.returned_id + {ID_OFFSET} FROM due, waiting_{table_name} w, ({RESPONSES_SQL}) a
        WHERE t.idd = due.newest_idd AND w.group_key = t.{group_key} AND w.idd < due.idd AND w.call_type = 'create'
          AND a.record_key = w.idd::VARCHAR AND a.call_type = 'create'"""
    )
    # Several people can share a member_vid, so add a key suffix to disambiguate their responses.
    has_shared_key = job.table == MEMBERSHIPS
    _populate_api_responses(
        tables,
        job.table,
        "due",
        "v.record_key || '#' || v.idd" if has_shared_key else "v.record_key",
    )
    if has_shared_key:
        tables.execute("UPDATE memberships SET member_vid = member_vid || '#' || idd")
    judge(tables, job)
    if has_shared_key:
        tables.execute(
            "UPDATE outcomes SET member_vid = regexp_replace(member_vid, '#[0-9]+$', '')"
        )
    tables.execute(
        f"UPDATE outcomes SET target_id = target_id - {ID_OFFSET} WHERE target_id > {ID_OFFSET // 2}"
    )
    tables.execute(f"CREATE OR REPLACE TABLE {table_name} AS FROM as_stored")
