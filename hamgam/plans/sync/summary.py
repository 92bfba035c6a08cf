"""Build a sync job's final run log entry."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, struct, when

from hamgam.functions.json_values import to_json_object
from hamgam.sources.run_log import FAILURE, SUCCESS
from hamgam.tables import FAILED, RETRY, SKIPPED, SYNCED, WAITING


@dataclass(frozen=True)
class RunSummary:
    job_id: str
    successful: int
    failed: int
    skipped: int
    waiting: int
    run_status: str
    message: str

    @property
    def decided(self) -> int:
        return self.successful + self.failed + self.skipped

    @property
    def details(self) -> dict:
        """Run-level details for the log entry. Individual items always go to `sync_log_details`, even for small runs."""
        if not self.decided and not self.waiting:
            return {"info": "No records found."}
        counts = {
            "synced_items": self.successful,
            "failed_items": self.failed,
            "skipped_items": self.skipped,
        }
        return {"item_counts": counts}


def summarise_run(job_id: str, subject: str, outcomes: DataFrame) -> RunSummary:
    """Count a run's outcomes. The run status is FAILURE if any unit failed."""
    counts = Counter(dict(outcomes.groupBy("outcome").count().collect()))
    successful = counts[SYNCED]
    failed = counts[FAILED]
    skipped = counts[SKIPPED] + counts[RETRY]
    if counts:
        message = f"Sync completed. Successful: {successful}, Failed: {failed}, Skipped/Retrying: {skipped}."
    else:
        message = f"No new or changed {subject} to sync."
    return RunSummary(
        job_id,
        successful,
        failed,
        skipped,
        counts[WAITING],
        FAILURE if failed else SUCCESS,
        message,
    )


def build_item_details(items: DataFrame) -> DataFrame:
    """Return one JSON object per non-waiting item, with the item in the synced, failed or skipped array."""

    def build_item_array(item: Column, *outcomes: str) -> Column:
        return when(col("outcome").isin(*outcomes), array(item)).otherwise(array())

    item_arrays = {
        "synced_items": build_item_array(col("item"), SYNCED),
        "failed_items": build_item_array(
            struct("item", col("message").alias("error"), "action"), FAILED
        ),
        "skipped_items": build_item_array(
            struct("item", col("message").alias("reason"), "action"), SKIPPED, RETRY
        ),
    }
    return items.filter(col("outcome") != WAITING).select(to_json_object(item_arrays))
