"""Field-level change history across the versions of a person's record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, struct

from hamgam.functions.json_values import build_struct
from hamgam.operators.ordering import with_id_blocks, with_lag
from hamgam.sources.store import Store

TRACKED_FIELDS = "first_name last_name national_code address landline mobile gender birthday job_post debtor_amount wallet".split()
FIELDS_EXCLUDED_ON_EDIT = ("mobile", "landline")


def member_change_history(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return one row per field that changed since the person's previous version, with its old and new values.

    `is_sent` is false for phone numbers: contact edits exclude them, so the CRM keeps the old value.
    """
    members = (
        Store(spark, data_dir, state_dir)
        .table("memberships")
        .filter(col("person_vid").isNotNull())
    )
    versions = members.select(
        "person_vid", "idd", struct("idd", *TRACKED_FIELDS).alias("new")
    )
    version_pairs = with_lag(
        with_id_blocks(versions), ["person_vid"], ["idd"], "new", "old"
    ).filter(col("old").isNotNull())
    comparisons = (
        build_struct(
            {
                "field_name": field,
                "old_value": col("old")[field].cast("string"),
                "new_value": col("new")[field].cast("string"),
                "is_sent": field not in FIELDS_EXCLUDED_ON_EDIT,
            }
        )
        for field in TRACKED_FIELDS
    )
    fields = version_pairs.select(
        "person_vid",
        "idd",
        col("old.idd").alias("previous_idd"),
        inline(array(*comparisons)),
    )
    return fields.filter(~col("old_value").eqNullSafe(col("new_value")))
