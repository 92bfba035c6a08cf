"""Command-line interface: `python -m hamgam <job> --data DIR [--state DIR] [options]`.

Each job's options and help text are generated from its function signature and docstring.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from hamgam.errors import InvalidRequestError
from hamgam.plans.admin import actions, export, mappings, triggers, upkeep
from hamgam.plans.members import history, identity
from hamgam.plans.reports import (
    audit,
    conversions,
    dashboard,
    estimates,
    failure_risk,
    finance,
    mapping_gaps,
    readiness,
    reconciliation,
    records,
    runs,
    search,
)
from hamgam.plans.sync import (
    contacts,
    crm_lists,
    cycle,
    deals,
    delivery,
    duplicates,
    exchange,
    invoices,
    products,
    receipts,
    service_invoices,
    source_changes,
    store_invoices,
)
from hamgam.session import build_session
from hamgam.sources import database, extracts, migration
from hamgam.sources.crm import CrmConfig
from hamgam.streaming import records as record_streams
from hamgam.streaming import replies as reply_streams

SYNC_MODULES = (
    cycle,
    duplicates,
    contacts,
    products,
    store_invoices,
    service_invoices,
    invoices,
    receipts,
    deals,
)
TRANSFER_MODULES = (
    exchange,
    delivery,
    crm_lists,
    source_changes,
    extracts,
    database,
    migration,
)
ADMIN_MODULES = (mappings, triggers, actions, export, upkeep)
REPORT_MODULES = (
    records,
    readiness,
    mapping_gaps,
    dashboard,
    search,
    runs,
    audit,
    reconciliation,
    finance,
)
ANALYSIS_MODULES = (conversions, estimates, failure_risk, identity, history)
STREAM_MODULES = (record_streams, reply_streams)
JOB_MODULES = (
    SYNC_MODULES
    + TRANSFER_MODULES
    + ADMIN_MODULES
    + REPORT_MODULES
    + ANALYSIS_MODULES
    + STREAM_MODULES
)
COMMON_PARAMETERS = ["spark", "data_dir", "state_dir"]
MAX_DISPLAY_ROWS = 40
OPTION_HELP = {
    "batch_size": "take only this many groups per table",
    "crm": "address and login of the CRM",
    "database": "address, login and own names of the source database",
    "hold_back": "pending rows to leave alone: deleted, skipped",
    "owner_id": "the CRM user who owns the contacts; by default the logged-in one",
    "resend_in_doubt": "also send the creates that a hard stop left without a reply",
    "versioned_replies": "also read the replies in next_responses, which name their version",
}


def discover_jobs() -> dict[str, Callable]:
    """Return all job functions, keyed by name. A job's first parameters are `spark`, `data_dir` and `state_dir`."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:3] == COMMON_PARAMETERS
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hamgam", description="Keep a CRM in step with versioned business tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, function in discover_jobs().items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--state",
            dest="state_dir",
            help="folder for what jobs write; omit for a trial run",
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; omit to print its first rows",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=MAX_DISPLAY_ROWS,
            metavar="ROWS",
            help="how many rows to print",
        )
        for parameter in list(inspect.signature(function).parameters.values())[
            len(COMMON_PARAMETERS) :
        ]:
            if parameter.annotation in OPTION_TYPES:
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    output_dir = options.pop("output", None)
    max_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hamgam").setLevel(logging.INFO)

    try:
        result = discover_jobs()[job_name](
            build_session(f"hamgam {job_name}"), **options
        )
    except InvalidRequestError as exc:
        parser.error(str(exc))
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(max_rows, truncate=False)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    is_required = parameter.default is parameter.empty
    default_help = (
        ""
        if is_required or not parameter.default
        else f" (default: {parameter.default})"
    )
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        required=is_required,
        help=(OPTION_HELP.get(parameter.name, "") + default_help).replace("%", "%%"),
        **OPTION_TYPES[parameter.annotation],
    )


def _json_file_option(config_class: type) -> dict:
    """Build an option that loads config from a JSON file, keeping secrets out of process lists and shell history."""
    return {
        "type": lambda path: config_class(**json.loads(Path(path).read_text())),
        "metavar": "JSON_FILE",
    }


OPTION_TYPES = {
    int: {"type": int},
    int | None: {"type": int},
    str: {"type": str},
    str | None: {"type": str},
    bool: {"action": "store_true"},
    Sequence[str]: {"nargs": "+"},
    Sequence[search.Search]: {
        "nargs": 3,
        "action": "append",
        "metavar": ("TABLE", "COLUMN", "PATTERN"),
    },
    CrmConfig: _json_file_option(CrmConfig),
    CrmConfig | None: _json_file_option(CrmConfig),
    database.Database: _json_file_option(database.Database),
}
