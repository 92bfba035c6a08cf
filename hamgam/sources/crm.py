"""HTTP client for sending CRM requests from the executors."""

import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hamgam.operators.answers import CALL_KEY, CATEGORY, CREATE, DEAL
from hamgam.sources.schemas import SCHEMAS, STRING, build_schema

CALL_TIMEOUT_S = 90
LOGIN_TIMEOUT_S = 15
UNAUTHORIZED = 401
CURRENT_USER_ENDPOINT = "User/getUserByToken"

RESPONSE_SCHEMA = StructType(
    [column for column in SCHEMAS["api_responses"] if column.name != "response_id"]
)

# Non-idempotent call types: resending one creates a duplicate record.
CREATING_CALLS = (CREATE, CATEGORY, DEAL)
# Possible delivery outcomes for a request within a task.
ANSWERED = "answered"
UNSENT = "unsent"
IN_DOUBT = "in doubt"
SEND_RESULT_SCHEMA = StructType(
    [*RESPONSE_SCHEMA, *build_schema(fate=STRING, fault=STRING)]
)

# This module runs on executors. Pickle it by value so they don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def http_transport(
    method: str, url: str, body: str, headers: dict[str, str], timeout: float
) -> tuple[int, str]:
    """Send one HTTP request and return the status code and body, including for error statuses."""
    headers = headers | {"Content-Type": "application/json"}
    request = urllib.request.Request(url, body.encode() or None, headers, method=method)
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class CrmConfig:
    """CRM connection settings and concurrency limits.

    `credentials` are posted to `login_url` to obtain an `access_token`. Responses are persisted
    after each batch of about `wave_size` requests, so a crash leaves at most one batch in doubt.
    """

    api_url: str
    login_url: str
    credentials: dict[str, str] = field(repr=False)
    transport: Callable[[str, str, str, dict[str, str], float], tuple[int, str]] = (
        http_transport
    )
    connections: int = 8
    wave_size: int = 100_000

    def log_in(self) -> str:
        status, body = self.transport(
            "POST", self.login_url, json.dumps(self.credentials), {}, LOGIN_TIMEOUT_S
        )
        token = json.loads(body).get("access_token") if status < 300 else None
        if not token:
            raise PermissionError(f"The CRM gave no access token (status {status})")
        return token

    def user_id(self) -> int:
        """Fetch the id of the authenticated CRM user."""
        headers = {"Authorization": f"Bearer {self.log_in()}"}
        status, body = self.transport(
            "GET", self.url(CURRENT_USER_ENDPOINT), "", headers, LOGIN_TIMEOUT_S
        )
        user_id = json.loads(body).get("id") if status < 300 else None
        if not user_id:
            raise PermissionError(
                f"The CRM named no user for this login (status {status})"
            )
        return user_id

    def url(self, endpoint: str) -> str:
        return f"{self.api_url.rstrip('/')}/{endpoint}"


class CrmConnection:
    """An authenticated CRM session for a single task."""

    def __init__(self, crm: CrmConfig):
        self.crm = crm
        self.token = crm.log_in()

    def send(self, request: dict) -> list[dict]:
        """Send a request and return all responses. On a 401, retry once if reauthentication succeeds."""
        responses = [self._attempt(request)]
        if responses[0]["status_code"] == UNAUTHORIZED:
            try:
                self.token = self.crm.log_in()
            except (OSError, HTTPException, ValueError):
                # Reauthentication failed, so the 401 is the final response.
                return responses
            responses.append(self._attempt(request))
        return responses

    def _attempt(self, request: dict) -> dict:
        method = request["http_method"]
        url = self.crm.url(request["endpoint"])
        payload = request["body"]
        if method == "GET":
            url = f"{url}?{urllib.parse.urlencode(json.loads(payload))}"
            payload = ""
        headers = {
            "Authorization": f"Bearer {self.token}",
            "Idempotency-Key": request["idempotency_key"],
        }
        status_code = body = net_error = None
        start_time = time.monotonic()
        try:
            status_code, body = self.crm.transport(
                method, url, payload, headers, CALL_TIMEOUT_S
            )
        except (OSError, HTTPException) as error:
            net_error = _classify_error(error)
        return {key: request[key] for key in CALL_KEY} | {
            "answered_at": datetime.now(UTC).replace(tzinfo=None),
            "status_code": status_code,
            "body": body,
            "net_error": net_error,
            "elapsed_ms": int((time.monotonic() - start_time) * 1000),
        }


class RequestSender:
    """Sends a task's requests, stopping at the first unexpected exception."""

    def __init__(self, crm: CrmConfig, is_repeat: bool = False):
        self.crm = crm
        self.is_repeat = is_repeat
        self.connection = None
        self.has_stopped = False

    def results(self, request: dict) -> list[dict]:
        call_key = {key: request[key] for key in CALL_KEY}
        if self.is_repeat and request["call_type"] in CREATING_CALLS:
            return [call_key | {"fate": IN_DOUBT}]
        if self.has_stopped:
            return [call_key | {"fate": UNSENT}]
        try:
            self.connection = self.connection or CrmConnection(self.crm)
            return [
                response | {"fate": ANSWERED}
                for response in self.connection.send(request)
            ]
        except Exception as error:
            self.has_stopped = True
            return [
                call_key
                | {
                    "fate": IN_DOUBT if self.connection else UNSENT,
                    "fault": repr(error),
                }
            ]


def send_all(requests_df: DataFrame, crm: CrmConfig) -> DataFrame:
    """Send outbox requests, one task per connection; return a SEND_RESULT_SCHEMA row per response or unanswered request.

    Every action on the result sends the requests, so write it once and read it back. An exception stops
    further calls without failing the task, which preserves the responses received so far. A task retried
    after executor loss can't tell which requests were already sent, so it marks its CREATING_CALLS as IN_DOUBT.
    """
    result_schema = to_arrow_schema(SEND_RESULT_SCHEMA)

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = RequestSender(crm, is_repeat=TaskContext.get().attemptNumber() > 0)
        for batch in batches:
            results = [
                result
                for request in batch.to_pylist()
                for result in sender.results(request)
            ]
            yield pa.RecordBatch.from_pylist(results, result_schema)

    idempotency_key = sha2(to_json(struct(*CALL_KEY, "after_response_id", "body")), 256)
    partitioned_df = requests_df.withColumn(
        "idempotency_key", idempotency_key
    ).repartition(crm.connections, "idempotency_key")
    # Sorting forces each task to read its entire input, so any shuffle fetch failure happens before the first call.
    return partitioned_df.sortWithinPartitions("idempotency_key").mapInArrow(
        send_partition, SEND_RESULT_SCHEMA
    )


def _classify_error(error: Exception) -> str:
    cause = getattr(error, "reason", error)
    if isinstance(cause, TimeoutError):
        return "timeout"
    return "connection" if isinstance(cause, OSError) else "other"
