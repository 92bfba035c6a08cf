"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from hamgam.cli import build_parser, discover_jobs, main
from hamgam.errors import InvalidRequestError
from tests.club import make_unsynced_tables, make_accepting_crm
from tests.helpers import rows_of


def test_every_job_has_help(capsys):
    parser = build_parser()
    assert all(name in parser.format_help() for name in discover_jobs())
    for name in discover_jobs():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0 and "--state" in capsys.readouterr().out


def test_job_runs_by_name_and_persists_state(spark, site, tmp_path):
    env = site(**make_unsynced_tables())
    dir_args = ["--data", env.data_dir, "--state", env.state_dir]
    main(
        [
            "nightly_sync_cycle",
            *dir_args,
            "--jobs",
            "dedupe_members",
            "sync_contacts",
            "--owner-id",
            "8",
        ]
    )
    assert env.requests("outbox/sync_contacts")["m1", "create"]["ownerUserID"] == 8

    main(["latest_job_status", *dir_args, "--output", str(tmp_path / "result")])
    assert rows_of(spark.read.parquet(str(tmp_path / "result")), "job_id") == [
        ("dedupe_members",),
        ("sync_contacts",),
    ]


def test_searches_option_accepts_table_column_and_pattern(site, capsys):
    main(
        [
            "explorer_search",
            "--data",
            site(**make_unsynced_tables()).data_dir,
            "--searches",
            "services",
            "title",
            "Y_g",
        ]
    )
    assert "Yoga" in capsys.readouterr().out


def test_credentials_are_loaded_from_file(tmp_path):
    # Dummy credentials.
    crm_config = {
        "api_url": "https://crm.invalid/api",
        "login_url": "https://crm.invalid/login",
        "credentials": {"password": "x"},
    }
    (tmp_path / "crm.json").write_text(json.dumps(crm_config))
    options = build_parser().parse_args(
        ["deliver_requests", "--data", "tables", "--crm", str(tmp_path / "crm.json")]
    )
    assert options.crm.credentials == {"password": "x"}


def test_rejected_option_is_reported_as_usage_error(site, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["sync_receipts", "--data", site().data_dir, "--hold-back", "old"])
    assert exc_info.value.code == 2 and "can't be held back" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("job", "options"),
    [
        ("nightly_sync_cycle", {"crm": make_accepting_crm()}),
        ("deliver_requests", {"crm": make_accepting_crm()}),
    ],
)
def test_dry_run_never_writes_to_external_systems(spark, site, job, options):
    with pytest.raises(InvalidRequestError, match="state folder"):
        discover_jobs()[job](spark, site().data_dir, **options)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
