"""Defaults and accessors for the manually maintained settings in `id_mappings`."""

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from hamgam.tables import RECEIPTS, SYNCED_TABLES, SourceTable

SYSTEM_SETTINGS = "SystemSettings"
DEFAULTS = "Defaults"
START_POINT = "MinimumIddFilter"

PERSON_LOOKUP_KEY = "InvoicePersonLookupKey"
DEALS_ENABLED = "DealCreationEnabled"
WAREHOUSE = "HostWarehouseID"
CITY = "DefaultCityID"
RECEIPT_ACCOUNT = "DefaultReceiptAccountID"

MAX_IDD = 2**63 - 1


class ManualSetting(NamedTuple):
    map_type: str
    source_id: str
    label: str
    default: str
    choices: tuple[str, ...] = ()


# Settings that operators maintain manually, with the default values for a new installation.
MANUAL_SETTINGS = (
    ManualSetting(
        SYSTEM_SETTINGS,
        PERSON_LOOKUP_KEY,
        "Column that names a buyer",
        "member_vid",
        ("member_vid", "person_vid"),
    ),
    ManualSetting(
        SYSTEM_SETTINGS, DEALS_ENABLED, "Open deals from invoices", "0", ("0", "1")
    ),
    ManualSetting(DEFAULTS, WAREHOUSE, "Warehouse of invoice lines", "2082"),
    ManualSetting(DEFAULTS, CITY, "City of addresses", "82"),
    ManualSetting(DEFAULTS, RECEIPT_ACCOUNT, "Account of unmapped receipts", "1"),
    *(
        ManualSetting(START_POINT, table.name, f"Start point of {table.name}", "")
        for table in SYNCED_TABLES
    ),
    ManualSetting("Gender", "0", "Men", "1"),
    ManualSetting("Gender", "1", "Women", "2"),
    ManualSetting("ProductType", "1", "Goods", "1"),
    ManualSetting("ProductType", "2", "Service", "3"),
)


@dataclass(frozen=True)
class Settings:
    """The ten saved settings that affect a job's query plan. Defaults are seeded, not applied at read time."""

    saved: dict[tuple[str, str], str]

    @classmethod
    def read(cls, id_mappings: DataFrame) -> "Settings":
        """Collect only the known settings to the driver so they can be pushed down to scans as literals."""
        map_types = [SYSTEM_SETTINGS, DEFAULTS, START_POINT]
        source_ids = [
            setting.source_id
            for setting in MANUAL_SETTINGS
            if setting.map_type in map_types
        ]
        settings_df = id_mappings.filter(
            col("map_type").isin(map_types) & col("source_id").isin(source_ids)
        )
        sorted_rows = sorted(
            settings_df.select(
                "mapping_id", "map_type", "source_id", "target_value"
            ).collect()
        )
        return cls(
            {(row.map_type, row.source_id): row.target_value for row in sorted_rows}
        )

    @property
    def deals_enabled(self) -> bool:
        return self.saved.get((SYSTEM_SETTINGS, DEALS_ENABLED)) == "1"

    def person_key(self, table: SourceTable) -> str:
        """Return the memberships join key that this table's `person_ref` references."""
        use_person_vid = (
            table == RECEIPTS
            or self.saved.get((SYSTEM_SETTINGS, PERSON_LOOKUP_KEY)) == "person_vid"
        )
        return "person_vid" if use_person_vid else "member_vid"

    def default(self, name: str) -> Column:
        """Return a saved default, such as the city, as a string literal, or null if it is not set."""
        return lit(self.saved.get((DEFAULTS, name))).cast("string")

    def start_point_text(self, table: SourceTable) -> str:
        return self.saved.get((START_POINT, table.name), "")

    def start_point(self, table: SourceTable) -> int | None:
        """Return the minimum `idd` to sync, or None if the setting is not a string of ASCII digits."""
        raw_value = self.start_point_text(table)
        return int(raw_value) if re.fullmatch("[0-9]+", raw_value) else None

    def in_scope(self, table: SourceTable) -> Column:
        """Return a predicate matching rows at or above the table's start point."""
        min_idd = self.start_point(table)
        if min_idd is None:
            return lit(True)
        return col("idd") > min(min_idd - 1, MAX_IDD)
