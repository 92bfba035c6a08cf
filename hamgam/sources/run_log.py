"""Job run logging, and the run tags that let an interrupted job resume."""

import itertools
import json
import logging
import time
import traceback
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from hamgam.session import create_literal_df
from hamgam.sources.datasets import PART, Version
from hamgam.sources.folders import Folder
from hamgam.sources.schemas import SCHEMAS
from hamgam.sources.store import Store

STARTED = "STARTED"
SUCCESS = "SUCCESS"
FAILURE = "FAILURE"

logger = logging.getLogger(__name__)


class RunSeries:
    """A named sequence of numbered runs. Restarts reuse the same run number until that run completes."""

    def __init__(self, store: Store, name: str):
        self.name = name
        self.folder = store.state / f"runs/{name}"

    def next_tag(self) -> str:
        return f"{self.name}.{self.folder.file_count('*.done') + 1}"

    def is_due(self, parent_run_folder: Folder) -> bool:
        """Claim the next run as a step of a parent run. Return False if the run it claimed earlier has completed."""
        next_tag = self.next_tag()
        if any(
            claimed_tag != next_tag
            for claimed_tag in parent_run_folder.glob(f"{self.name}.*")
        ):
            return False
        parent_run_folder.touch(next_tag)
        return True

    @contextmanager
    def next_run(self) -> Iterator[str]:
        """Yield the tag for the run's writes, then mark the run complete unless the block raises."""
        tag = self.next_tag()
        yield tag
        self.folder.touch(f"{tag}.done")


class RunLog:
    """Starts and logs job runs. Concurrent runs must share an instance to keep log ids unique."""

    def __init__(self, store: Store):
        self.store = store
        latest_entry = (
            store.table("sync_log").select("log_id").orderBy(desc("log_id")).first()
        )
        self._log_ids = itertools.count(latest_entry.log_id + 1 if latest_entry else 1)

    @contextmanager
    def run(self, job_id: str, series: str | None = None) -> Iterator["Run"]:
        """Start the next run of a job, or of a separate `series` logged under the same job id.

        Logs STARTED on entry and FAILURE if the block raises. The caller is responsible for logging the result.
        """
        with RunSeries(self.store, series or job_id).next_run() as tag:
            run = Run(self.store, job_id, tag, self._log_ids)
            run.log(STARTED, "Job execution started.")
            try:
                yield run
            except Exception as error:
                details = {"error": str(error), "traceback": traceback.format_exc()}
                try:
                    run.log(
                        FAILURE,
                        f"Job '{job_id}' failed with a critical exception: {error}",
                        details,
                    )
                except Exception:
                    logger.exception("The crash of %s could not be logged", job_id)
                raise


class LogItems(NamedTuple):
    """Staged `sync_log_details` rows that are published once the entry with this `log_id` is logged."""

    log_id: int
    rows: Version


class Run:
    """A single job run. Its writes use `tag`, so a restart skips those already committed."""

    def __init__(self, store: Store, job_id: str, tag: str, log_ids: Iterator[int]):
        self.store = store
        self.job_id = job_id
        self.tag = tag
        self._log_ids = log_ids
        self._started = time.monotonic()

    def stage_items(self, details_df: DataFrame) -> LogItems:
        """Stage any number of JSON detail rows for a log entry that has not been written yet."""
        log_id = next(self._log_ids)
        items_df = details_df.toDF("details").select(
            lit(log_id).cast("long").alias("log_id"), "details"
        )
        return LogItems(
            log_id,
            self.store.table_writes("sync_log_details").stage(
                items_df.write.parquet, PART
            ),
        )

    def log(
        self,
        status: str,
        message: str,
        details: dict | None = None,
        items: LogItems | None = None,
    ) -> None:
        """Append an entry to `sync_log`, then publish its `items`. This order prevents orphaned detail rows."""
        entry = {
            "log_id": items.log_id if items else next(self._log_ids),
            "job_id": self.job_id,
            "logged_at": datetime.now(UTC).replace(tzinfo=None).isoformat(),
            "run_status": status,
            "message": message,
            "duration_s": (
                None if status == STARTED else time.monotonic() - self._started
            ),
            "details": (
                None if details is None else json.dumps(details, ensure_ascii=False)
            ),
        }
        self.store.append_to_table(
            "sync_log",
            create_literal_df(self.store.spark, [entry], SCHEMAS["sync_log"].toDDL()),
        )
        if items:
            items.rows.publish()
        logger.info("%s %s: %s", self.job_id, status, message)
