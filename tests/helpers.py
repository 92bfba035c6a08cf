"""Helpers for building small test tables and comparing results."""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hamgam.sources.outbox import Outbox
from hamgam.sources.schemas import SCHEMAS
from hamgam.sources.store import Store

INPUT_TABLES = [name for name in SCHEMAS if name != "sync_log_details"]
NOON = datetime(2025, 3, 20, 12)


class SimulatedCrash(Exception):
    """Raised by tests to simulate a job crash."""


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write rows to one Parquet file. The first column defaults to a 1-based row number, the rest to null."""
    schema = SCHEMAS[table]
    numbered_rows = [
        {schema.names[0]: row_number} | row for row_number, row in enumerate(rows, 1)
    ]
    assert all(set(row) <= set(schema.names) for row in numbered_rows)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(numbered_rows, to_arrow_schema(schema)), path)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables. Omitted tables are written empty."""
    assert set(tables) <= set(INPUT_TABLES)
    for name in INPUT_TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_mapping_rows(**map_types: dict) -> list[dict]:
    return [
        {"map_type": map_type, "source_id": source_id, "target_value": value}
        for map_type, values in map_types.items()
        for source_id, value in values.items()
    ]


def make_api_response(
    source_table: str,
    record_key: str,
    call_type: str,
    body: object,
    status_code: int = 200,
    **overrides,
) -> dict:
    call = {
        "source_table": source_table,
        "record_key": record_key,
        "call_type": call_type,
    }
    return (
        call
        | {"answered_at": NOON, "status_code": status_code, "body": json.dumps(body)}
        | overrides
    )


def make_lookup_response(
    lookup_type: str, body: object, status_code: int = 200, **overrides
) -> dict:
    response = {
        "answered_at": NOON,
        "status_code": status_code,
        "body": json.dumps(body),
    }
    return {"lookup_type": lookup_type} | response | overrides


def make_next_day_row(table: str, idd: int, values: dict) -> dict:
    return {"source_table": table, "idd": idd, table: values}


@dataclass
class SyncEnvironment:
    """A test environment with input tables and the state shared by its jobs."""

    spark: SparkSession
    data_dir: str
    state_dir: str

    @property
    def store(self) -> Store:
        return Store(self.spark, self.data_dir, self.state_dir)

    def run(self, job: Callable, **options) -> DataFrame:
        return job(self.spark, self.data_dir, self.state_dir, **options)

    def add(self, table: str, *rows: dict) -> None:
        self.store.append_to_table(table, create_df(self.spark, table, rows))

    def written(self, name: str) -> DataFrame:
        """Read the current contents of a Parquet dataset in the state directory."""
        return self.spark.read.parquet(
            *(version.path for version in self.store.dataset(name).current())
        )

    def requests(self, name: str) -> dict[tuple[str, str], dict]:
        """Return an outbox's request bodies by (record_key, call_type), asserting that these keys are unique."""
        rows = Outbox(self.store.dataset(name)).read().collect()
        bodies = {(row.record_key, row.call_type): json.loads(row.body) for row in rows}
        assert len(bodies) == len(rows)
        return bodies

    def states(self, table: str) -> list[tuple]:
        """Return the status, message and CRM ID of each row in a table, oldest first."""
        rows = rows_of(
            self.store.table(table), "idd", "fetch_status", "fetch_message", "target_id"
        )
        return [row[1:] for row in rows]

    def drop_in_inbox(self, table: str, *rows: dict) -> None:
        write_rows(
            Path(self.state_dir, "inbox", table, f"{uuid.uuid4().hex}.parquet"),
            table,
            rows,
        )


def create_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table])),
        SCHEMAS[table],
    )


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        to_multiset(selected_df).elements(),
        key=lambda row: [(value is not None, value) for value in row],
    )


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    return Counter(
        map(
            _to_hashable,
            rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else rows,
        )
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    assert {"unexpected": actual - expected, "missing": expected - actual} == {
        "unexpected": {},
        "missing": {},
    }


def load_duckdb_tables(data_dir: str):
    """Return an in-process DuckDB connection with a copy of every input table."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.execute(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def execute_and_get_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return get_physical_plan(df)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value
