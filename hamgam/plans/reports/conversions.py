"""Convert the dates and amounts of entire tables to the formats that the CRM expects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hamgam.functions.jalali import jalali_stamp
from hamgam.functions.words import amount_words
from hamgam.operators.joins import union_all
from hamgam.plans.sync.contacts import with_gregorian_dates
from hamgam.sources.store import Store
from hamgam.tables import BUSINESS_DATES, SourceTable


def jalali_to_gregorian(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Convert each membership's manually entered birth and join dates to ISO strings, or null if invalid."""
    members = Store(spark, data_dir, state_dir).table("memberships")
    return with_gregorian_dates(members).select("idd", "birth_date", "joined_date")


def gregorian_to_jalali(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Format the date of every invoice and receipt as a Jalali timestamp."""
    store = Store(spark, data_dir, state_dir)

    def select_dates(table: SourceTable) -> DataFrame:
        timestamp = col(BUSINESS_DATES[table]).cast("timestamp_ntz")
        return store.table(table.name).select(
            lit(table.name).alias("source_table"), "idd", timestamp.alias("moment")
        )

    return union_all(map(select_dates, BUSINESS_DATES)).select(
        "source_table", "idd", jalali_stamp("moment").alias("jalali_stamp")
    )


def amount_in_words(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Spell out each receipt's amount in Persian words, as printed on an income record."""
    receipts = Store(spark, data_dir, state_dir).table("receipts")
    return receipts.select(
        "idd", "amount", amount_words("amount").alias("amount_words")
    )
