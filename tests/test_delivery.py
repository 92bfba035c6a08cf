"""Tests for CRM request delivery using stub transports. All credentials and tokens are dummy values."""

import io
import json
import urllib.error
from dataclasses import replace
from http.client import BadStatusLine
from pathlib import Path

import pytest

from hamgam.errors import DeliveryAbortedError
from hamgam.plans.sync.contacts import sync_contacts
from hamgam.plans.sync.crm_lists import refresh_crm_lists
from hamgam.plans.sync.delivery import deliver_requests
from hamgam.plans.sync.receipts import sync_receipts
from hamgam.sources.crm import CrmConnection, CrmConfig, RequestSender, http_transport
from hamgam.sources.store import Store
from tests.club import (
    INVOICE_HEADER,
    MEMBER,
    RECEIPT,
    SYNCED_MEMBER,
    mappings,
    make_accepting_crm,
)
from tests.helpers import (
    SyncEnvironment,
    SimulatedCrash,
    make_lookup_response,
    make_api_response,
    rows_of,
)

REQUEST = {
    "source_table": "services",
    "record_key": "s1",
    "call_type": "create",
    "http_method": "POST",
    "endpoint": "Product/addNew",
    "body": "{}",
    "idempotency_key": "k1",
}


def make_scripted_crm(*outcomes, logins: int = 9) -> tuple[CrmConfig, list]:
    """Return a stub CRM that replays the given statuses or errors in order, and a log of request URLs and headers."""
    outcomes, tokens, calls = iter(outcomes), iter(range(logins)), []

    def transport(method, url, body, headers, timeout):
        if url == "crm://login":
            token = next(tokens, None)
            return (
                (403, "No")
                if token is None
                else (200, json.dumps({"access_token": f"t{token}"}))
            )
        calls.append((url, headers["Authorization"], headers.get("Idempotency-Key")))
        outcome = next(outcomes)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome, "body"

    return (
        CrmConfig("crm://api/", "crm://login", {"password": "made-up"}, transport),
        calls,
    )


@pytest.mark.parametrize("second_status", [200, 401])
def test_reauthenticates_and_retries_once_on_401(second_status):
    crm, calls = make_scripted_crm(401, second_status)
    assert [
        response["status_code"] for response in CrmConnection(crm).send(REQUEST)
    ] == [401, second_status]
    assert calls == [
        ("crm://api/Product/addNew", f"Bearer t{n}", "k1") for n in range(2)
    ]


def test_returns_401_if_reauthentication_fails():
    crm, _ = make_scripted_crm(401, logins=1)
    assert [
        response["status_code"] for response in CrmConnection(crm).send(REQUEST)
    ] == [401]


def test_failed_login_raises_and_repr_hides_credentials():
    crm, _ = make_scripted_crm(logins=0)
    with pytest.raises(PermissionError):
        CrmConnection(crm)
    assert "made-up" not in repr(crm)


@pytest.mark.parametrize(
    ("error", "name"),
    [
        (TimeoutError(), "timeout"),
        (urllib.error.URLError(TimeoutError()), "timeout"),
        (urllib.error.URLError(ConnectionRefusedError()), "connection"),
        (BadStatusLine("?"), "other"),
    ],
)
def test_network_errors_are_recorded_and_not_retried(error, name):
    [response] = CrmConnection(make_scripted_crm(error)[0]).send(REQUEST)
    assert (response["status_code"], response["body"], response["net_error"]) == (
        None,
        None,
        name,
    )


def test_http_transport_returns_error_responses(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (
            request.method,
            request.data.decode(),
            request.get_header("Content-type"),
        ) == ("PUT", '"سلام"', "application/json")
        raise urllib.error.HTTPError(
            request.full_url, 404, "Not Found", {}, io.BytesIO("نیست".encode())
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert http_transport("PUT", "https://crm.invalid/a", '"سلام"', {}, 1) == (
        404,
        "نیست",
    )


def test_interrupted_delivery_resumes_with_remaining_batches(site, monkeypatch):
    members = [
        MEMBER | {"person_vid": f"p{n}", "member_vid": f"m{n}"} for n in range(30)
    ]
    env = site(
        id_mappings=mappings(),
        memberships=[*members, MEMBER | {"person_vid": "keyless", "member_vid": None}],
    )
    env.run(sync_contacts)
    crm = replace(make_accepting_crm(), wave_size=10)
    original_append = Store.append_to_table

    def append_then_interrupt(*args):
        original_append(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "append_to_table", append_then_interrupt)
        env.run(deliver_requests, crm=crm)
    sent_count = env.store.table("api_responses").count()
    assert 0 < sent_count < 30
    assert env.run(deliver_requests, crm=crm).count() == 30 - sent_count
    assert env.run(deliver_requests, crm=make_accepting_crm()).isEmpty()

    assert (
        env.store.table("api_responses").select("response_id").distinct().count() == 30
    )
    assert rows_of(env.run(sync_contacts).groupBy("outcome").count()) == [
        ("SYNCED", 30),
        ("WAITING", 1),
    ]


def test_user_id_is_fetched_from_crm():
    assert make_accepting_crm().user_id() == 8
    with pytest.raises(PermissionError, match="503"):
        make_scripted_crm(503)[0].user_id()


def test_crm_lists_are_refetched_each_run_and_preserved_during_outage(site):
    saved_mappings = mappings(
        Organization={"north": "21", "south": "22"},
        BankAccount={"21": "7", "22": "82", "23": "83"},
    )
    env = site(
        id_mappings=saved_mappings,
        invoice_headers=[
            INVOICE_HEADER,
            INVOICE_HEADER | {"invoice_vid": "h2", "organization_vid": "south"},
        ],
    )

    def unavailable_transport(method, url, body, headers, timeout):
        return (
            (200, '{"access_token": "made-up"}')
            if url.endswith("login")
            else (503, "{}")
        )

    for crm, status_code in [
        (make_accepting_crm(), 200),
        (
            CrmConfig(
                "crm://api", "crm://login", {}, unavailable_transport, connections=1
            ),
            503,
        ),
    ]:
        env.run(refresh_crm_lists, crm=crm)
        assert (
            env.store.table("lookup_responses")
            .filter(f"status_code = {status_code}")
            .count()
            == 3
        )
        mappings_df = env.store.table("id_mappings").filter(
            "map_type IN ('BankAccount', 'ProductCategory')"
        )
        assert dict(rows_of(mappings_df, "source_id", "target_value")) == {
            "21": "81",
            "23": "83",
            "drinks": "53",
        }


def test_refresh_preserves_mapping_ids_and_is_idempotent(site):
    categories = [{"id": 52, "title": "classes"}, {"id": 53, "title": "drinks"}]
    env = site(
        id_mappings=mappings(ProductCategory={"classes": "51", "gear": "54"}),
        lookup_responses=[
            make_lookup_response("categories", categories),
            make_lookup_response("categories", {"message": "Down"}),
        ],
    )
    rows_before = rows_of(
        env.store.table("id_mappings").filter("source_id <> 'gear'"),
        "mapping_id",
        "source_id",
    )
    assert rows_of(
        env.run(refresh_crm_lists).filter("change_type <> 'kept'").drop("map_type")
    ) == [
        ("classes", "52", "updated"),
        ("drinks", "53", "inserted"),
        ("gear", None, "deleted"),
    ]
    assert rows_of(env.run(refresh_crm_lists).select("change_type").distinct()) == [
        ("kept",)
    ]
    *existing_rows, inserted_row = rows_of(
        env.store.table("id_mappings"), "mapping_id", "source_id"
    )
    assert existing_rows == rows_before and inserted_row[1] == "drinks"


def make_recording_crm(log_path: Path, breaks_after: int | None = None) -> CrmConfig:
    """Notes each call that it accepts as a line of `ledger`. Its made-up fault is no network error."""
    accepting_transport = make_accepting_crm().transport
    log_path.touch()

    def transport(method, url, body, headers, timeout):
        if "Idempotency-Key" in headers:
            if len(log_path.read_text().splitlines()) == breaks_after:
                raise RuntimeError("made-up fault")
            with log_path.open("a") as log_file:
                print(json.dumps(json.loads(body)), file=log_file)
        return accepting_transport(method, url, body, headers, timeout)

    return replace(make_accepting_crm(), transport=transport, connections=1)


@pytest.fixture
def queued_receipts(site) -> SyncEnvironment:
    receipts = [RECEIPT | {"receipt_vid": f"r{n}", "amount": n + 1} for n in range(30)]
    env = site(id_mappings=mappings(), memberships=[SYNCED_MEMBER], receipts=receipts)
    env.run(sync_receipts)
    return env


def test_mid_batch_failure_persists_responses_and_sends_no_duplicates(
    queued_receipts, tmp_path
):
    env = queued_receipts
    log_path = tmp_path / "ledger"
    with pytest.raises(DeliveryAbortedError, match="made-up fault"):
        env.run(deliver_requests, crm=make_recording_crm(log_path, breaks_after=20))
    assert env.store.table("api_responses").count() == 20

    assert env.run(deliver_requests, crm=make_recording_crm(log_path)).count() == 9
    assert rows_of(env.written("reports/undelivered"), "obstacle") == [("in doubt",)]
    assert (
        env.run(
            deliver_requests, crm=make_recording_crm(log_path), resend_in_doubt=True
        ).count()
        == 1
    )
    logged_calls = log_path.read_text().splitlines()
    assert len(logged_calls) == len(set(logged_calls)) == 30


def test_in_doubt_creates_are_reported_and_not_resent_after_crash(
    queued_receipts, tmp_path, stop_before
):
    env = queued_receipts
    log_path = tmp_path / "ledger"
    stop_before("delivery/results")
    with pytest.raises(SimulatedCrash):
        env.run(deliver_requests, crm=make_recording_crm(log_path))
    env.add(
        "api_responses",
        make_api_response(
            "receipts", "r7", "create", {"addedIncomes": [{"id": 9}]}, response_id=1
        ),
    )
    assert env.run(deliver_requests, crm=make_recording_crm(log_path)).isEmpty()
    assert (
        rows_of(env.written("reports/undelivered"), "obstacle") == [("in doubt",)] * 29
    )
    assert len(log_path.read_text().splitlines()) == 30


def test_retried_task_resends_edits_but_not_creates():
    crm, calls = make_scripted_crm(200)
    sender = RequestSender(crm, is_repeat=True)
    results = [
        *sender.results(REQUEST),
        *sender.results(REQUEST | {"call_type": "edit"}),
    ]
    assert [result["fate"] for result in results] == ["in doubt", "answered"] and len(
        calls
    ) == 1


def test_failed_login_marks_requests_as_unsent():
    sender = RequestSender(make_scripted_crm(logins=0)[0])
    assert [result["fate"] for _ in range(2) for result in sender.results(REQUEST)] == [
        "unsent",
        "unsent",
    ]


def test_delivery_sets_owner_id_and_reports_skipped_requests(site, tmp_path):
    member_overrides = [
        {"person_vid": "same key", "first_name": "Mina"},
        {"person_vid": "keyless", "member_vid": None},
    ]
    env = site(
        id_mappings=mappings(),
        memberships=[MEMBER, *(MEMBER | overrides for overrides in member_overrides)],
    )
    env.run(sync_contacts)
    env.run(deliver_requests, crm=make_recording_crm(tmp_path / "ledger"))
    [payload] = map(json.loads, (tmp_path / "ledger").read_text().splitlines())
    assert (payload["name"], payload["ownerUserID"]) == ("Mina", 8)
    assert rows_of(env.written("reports/undelivered"), "group_key", "obstacle") == [
        ("keyless", "no record key"),
        ("p1", "another request makes the same call"),
    ]
