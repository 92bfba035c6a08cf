"""Generate small random tables with frequent key collisions and edge-case values in every column.

All data, including the malformed JSON, is synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from hamgam.tables import source_table
from tests.helpers import make_mapping_rows, make_next_day_row, write_tables

# Three configurations: a valid one, one that looks up buyers by person ID, and a misconfigured one.
CONFIG_VARIANTS = {
    "awkward": {
        "SystemSettings": {
            "DealCreationEnabled": "1",
            "InvoicePersonLookupKey": "PERSON_VID",
        },
        "Defaults": {
            "HostWarehouseID": " 44\n",
            "DefaultCityID": "+07",
            "DefaultReceiptAccountID": "61",
        },
        "MinimumIddFilter": {
            "memberships": "0040000000",
            "invoice_headers": "30000000",
            "receipts": " 5",
        },
    },
    "by_person": {
        "SystemSettings": {
            "DealCreationEnabled": "1",
            "InvoicePersonLookupKey": "person_vid",
        },
        "Defaults": {
            "HostWarehouseID": "0",
            "DefaultCityID": "",
            "DefaultReceiptAccountID": "till",
        },
        "MinimumIddFilter": {
            "services": "20000000",
            "service_invoices": "50000000",
            "receipts": "۵",
            "memberships": "",
        },
    },
    "neglected": {
        "SystemSettings": {"DealCreationEnabled": "1 "},
        "MinimumIddFilter": {
            "services": "9" * 25,
            "receipts": "60000000",
            "invoice_headers": "7\n",
        },
    },
}
VALUE_MAPPINGS = {
    "Gender": {"0": "1", "1": "\t2", "2": "x"},
    "ProductType": {"1": "1", "2": "3", "3": ""},
    "ProductUnit": {"1": "11", "2": "-12", "3": "1.5", "None": "5"},
    "Organization": {
        "north": "021",
        "south": "22",
        "east": "9" * 20,
        "west": "23",
        "": "21",
    },
    "BankAccount": {"21": "81", "021": "99", "23": "none"},
    "CreatorUser": {"ali": "31", "Ali": "32", "sara": "۳"},
    "RecognitionMethods": {"friend": "41", "web": "", "radio": "#4", "": "bad"},
    "ProductCategory": {"drinks": "51", "gear": "?"},
    "ReceiptAccount": {"melli": "62", "saman": "", "till": "6 3", "": "64"},
}

TEXTS = [
    None,
    "",
    " ",
    "plain",
    "VORzu",
    "کفش ورزشی",
    "it's",
    'say "hi", \\ ok',
    "two\r\nlines\r",
    "😀" * 3,
    "None",
    "{}%s",
]
STATUSES = [None] * 5 + [
    "SKIPPED",
    "SYNCED",
    "SYNCED",
    "FAILED",
    "FAILED",
    "SUPERSEDED",
    "IGNORED",
    "failed",
    "",
    "PENDING",
]
MESSAGES = [
    *TEXTS,
    *[
        "Dependency not met: 'a'",
        "Dependency not met: 'b\nc' and 'd",
        "dependency not met",
        "Invoice has no items",
    ]
    * 2,
    *["API Error (503): down", "API Error (400): no", "Skipped: Marked as a duplicate."]
    * 2,
]
AMOUNTS = [
    None,
    *map(
        Decimal, ["0", "0.50", "-0.99", "1", "9.75", "-3.20", "125000", "1" + "0" * 20]
    ),
]
FLAGS = [None] * 8 + [True, False]
QUANTITIES = [None, 0, 1, 1, 2, 7, -1, 10**12]
DATES = [
    None,
    date(2025, 3, 20),
    date(2025, 3, 21),
    date(2024, 9, 1),
    date(2024, 8, 31),
    date(2023, 1, 2),
    date(1900, 1, 1),
]
JALALI_DATES = [
    *["1370/01/02", "1370-1-2", " ۱۳۷۰ / ۰۱ / ٢\n", "01370/001/02", "1403/12/30"] * 2,
    *[
        None,
        "",
        "____/__/__",
        "1402/12/30",
        "1370/01-02",
        "1370/07/31",
        "0/1/1",
        "1/1/1",
        "9377/12/29",
        "9378/1/1",
    ],
    *[
        "1370/01/02 10:00",
        "13 70/1/2",
        "+1370/1/2",
        "99999999999/1/1",
        "1370/13/1",
        "2001-05-06",
    ],
]
RESPONSE_BODIES = [
    *[
        '{"id": 700}',
        ' {"id": -5, "addresses": [{"id": 8}, {"id": 9}]}\n',
        '{"id": 1, "addresses": [{"id": 0}]}',
    ]
    * 9,
    *['{"error": null, "addedIncomes": [{"id": 90}], "id": 71}'] * 9,
    *[
        '{"error": "", "addedIncomes": [{"id": 91}, {}]}',
        '{"error": 5, "addedIncomes": [{}, {"id": 92}]}',
    ],
    *[
        '{"error": "closed", "addedIncomes": [{"id": 93}]}',
        '{"addedIncomes": {"id": 94}, "addresses": {"id": 3}}',
    ],
    *[
        '{"id": 0}',
        '{"id": "7"}',
        '{"id": 7.0}',
        '{"id": true}',
        '{"ID": 7}',
        '{"id": 99999999999999999999}',
    ],
    *[
        '{"id": 7',
        '{"id": 7} x',
        '{"id": 7}}',
        "{'id': 7}",
        '[{"id": 7}]',
        '{"message": "", "error": "e"}',
        '"text"',
    ],
    *[
        '{"message": 5, "error": "e"}',
        '{"message": "نشد \\"x\\""}',
        None,
        "",
        " ",
        "null",
        "<html>" + "😀" * 300,
    ],
]
DEAL_BODIES = ["801", "802", " +803\n", "0", "-4", "8.0", '"8"', "", None, '{"id": 8}']
LOOKUP_BODIES = {
    "current_user": [
        *['{"id": 8}', '{"id": 9, "name": null}'] * 4,
        '{"id": "8"}',
        '{"id": 8',
    ],
    "bank_account": [
        *['{"defaultBankAccountID": 81}', '{"defaultBankAccountID": -82}'] * 2,
        *[
            '{"defaultBankAccountID": 0}',
            '{"defaultBankAccountID": "83"}',
            "{}",
            "[]",
            '{"id": 1',
            None,
        ],
    ],
    "categories": [
        '[{"id": 51, "title": "drinks"}, {"id": 52, "title": "new"}, null, 7, {"id": 53, "title": ""}, {"id": 54}]',
        ' [{"id": 1, "title": "gear"}, {"id": 55, "title": "gear"}, {"id": 56, "title": 7}, {"id": 57, "title": " "}]',
        '[{"id": 58, "title": "drinks"}, {"id": 5.5, "title": "drinks"}, {"id": 0, "title": "new"}]',
        *[
            "[]",
            '[{"id": 59, "title": "cut"}',
            '[{"id": 59, "title": "twice"}],[]',
            '{"id": 59, "title": "alone"}',
        ],
    ],
}


def write_edge_case_tables(output_dir: Path, variant: str, seed: int = 0) -> str:
    generator = _EdgeCaseGenerator(random.Random(f"{variant} {seed}"))
    names = [None, "", "b", "B", "a", "É", "نام"]
    mappings = [
        row | {"source_name": generator.pick(names)}
        for row in make_mapping_rows(**VALUE_MAPPINGS, **CONFIG_VARIANTS[variant])
    ]
    sources = generator.source_tables()
    return write_tables(
        output_dir,
        id_mappings=mappings,
        **sources,
        **generator.service_tables(),
        **generator.next_day(sources),
    )


class _EdgeCaseGenerator:
    def __init__(self, rng: random.Random):
        self.rng = rng
        self.pick = rng.choice
        self.persons = [None, "", *(f"{n % 10}p{n}" for n in range(70))]
        self.members = [
            None,
            None,
            "",
            *self.persons[2:30],
            *(f"m{n}" for n in range(70)),
        ]
        self.services = [None, "A-4F", "A\n-4F", *(f"s{n}" for n in range(40))]
        self.invoices = [None, "", "ǅ", "😀", "￮", *(f"i{n}" for n in range(130))]
        self.items = [None, "i1", "i2", *(f"l{n}" for n in range(25))]
        self.receipts = [None, *(f"r{n}" for n in range(110))]
        self.categories = [
            None,
            "",
            *["drinks"] * 6,
            "drinks ",
            "gear",
            "new",
            "newer",
            "کتاب",
        ]

    def rows(self, count: int, id_column: str, **column_choices) -> list[dict]:
        """Generate rows in random order, with unique IDs separated by both small and large gaps."""
        ids = [
            index // 3 * 2_000_000 + index
            for index in self.rng.sample(range(count * 2), count)
        ]
        return [
            {id_column: row_id}
            | {name: self.pick(choices) for name, choices in column_choices.items()}
            for row_id in ids
        ]

    def versions(self, count: int, **column_choices) -> list[dict]:
        target_ids = [None, None, 0, 1, *range(100, 112)]
        return self.rows(
            count,
            "idd",
            target_id=target_ids,
            fetch_status=STATUSES,
            fetch_message=MESSAGES,
            **column_choices,
        )

    def moments(self) -> list[datetime]:
        """Return timestamps with gaps around the one-hour boundary, on a night when DST starts in some zones."""
        offsets = [
            timedelta(minutes=minutes)
            for minutes in (-150, 0, 30, 59, 60, 120, 570, 1440)
        ]
        return [
            datetime(2025, 3, 9, 2, 30) + offset + timedelta(microseconds=micros)
            for offset in offsets
            for micros in (0, 1)
        ]

    def source_tables(self) -> dict[str, list[dict]]:
        buyers = [*self.members, *self.persons[2:30] * 6, "nobody", self.persons[-1]]
        units = [*[1, 2] * 12, 3, 4, 5, None]
        invoice_choices = {
            "invoice_vid": self.invoices,
            "title": TEXTS,
            "person_ref": buyers,
            "organization_vid": [
                *["north"] * 25,
                "south",
                "east",
                "west",
                "",
                "unknown",
                None,
            ],
            "creator_vid": [*["ali", "Ali"] * 10, "sara", "ali ", None],
            "tax_percent": AMOUNTS,
            "is_delete": FLAGS,
        }
        line_item_choices = {
            "product_vid": [*self.services, "gone"],
            "quantity": QUANTITIES,
            "discount": AMOUNTS,
            "unit_ref": units,
            "product_type": [None, 1, 2],
            "line_index": [None, 0, 1, 2, -1],
        }
        numbers = [None, 0, 10, -5, 2100]
        accounts = [None, "", "melli", "melli", "saman", "till", "other"]
        return {
            "memberships": self.versions(
                220,
                person_vid=self.persons,
                member_vid=self.members,
                first_name=[None, "", " ", "علي", "علی", "ALI", "ali", "alé", "a‌li"],
                last_name=[None, "", " ", "كريمي", "کریمی", "کرمی", "x", "😀", "😀x"],
                mobile=[
                    None,
                    "",
                    "1\n4",
                    "1😀4",
                    *["0900"] * 25,
                    *(f"09{n}" for n in range(110, 230)),
                ],
                national_code=[None, None, "", "09111", *map(str, range(300))],
                landline=[None, "", "021"],
                gender=[*[0, 1] * 6, 2, 9, None],
                birthday=JALALI_DATES,
                membership_date=JALALI_DATES,
                recognition_method=[None, "", "friend", "friend", "web", "radio", "tv"],
                **dict.fromkeys(["address", "description", "job_post"], TEXTS),
                **dict.fromkeys(
                    ["membership_code", "account_code", "debtor_amount", "wallet"],
                    numbers,
                ),
            ),
            "services": self.versions(
                90,
                service_vid=self.services,
                title=TEXTS,
                service_group=self.categories,
                product_type=[*[1, 2] * 5, 3, 4, None],
                unit_ref=units,
                price=numbers,
                product_code=numbers,
            ),
            "invoice_headers": self.versions(
                240, **invoice_choices, issue_date=DATES, addition_deduction=AMOUNTS
            ),
            "invoice_items": self.versions(
                330,
                **line_item_choices,
                invoice_vid=[*self.invoices, "headless"],
                item_vid=self.items,
                title=TEXTS,
                unit_price=[*numbers, 2**63 - 1],
                is_delete=FLAGS,
            ),
            "service_invoices": self.versions(
                240,
                **invoice_choices,
                **line_item_choices,
                issue_date=[None, *self.moments()],
                unit_price=AMOUNTS,
                service_title=TEXTS,
            ),
            "receipts": self.versions(
                200,
                receipt_vid=self.receipts,
                person_ref=buyers,
                title=TEXTS,
                amount=[
                    None,
                    0,
                    1000,
                    -21,
                    110_315,
                    10**15 - 1,
                    10**15,
                    -(2**63),
                    2 * 10**9 + 1,
                ],
                pay_method=[None, "", "حواله", "چک", "نقد", "نقد ", "چك"],
                cheque_number=[None, "", "77"],
                is_delete=FLAGS,
                **dict.fromkeys(
                    ["receipt_date", "cheque_date"],
                    [*DATES, date(622, 3, 20), date(622, 3, 21), date.max],
                ),
                **dict.fromkeys(
                    ["bank_account", "bank_name", "receive_type"], accounts
                ),
            ),
        }

    def service_tables(self) -> dict[str, list[dict]]:
        sale_keys = {
            (self.pick(self.invoices[1:]), self.pick(self.items[1:]))
            for _ in range(600)
        }
        sale_keys |= {(invoice, invoice) for invoice in self.invoices[1::4]}
        triggers = self.rows(
            8,
            "product_id",
            product_title=["b", "B", "آب"],
            funnel_level_id=[None, 0, 5, 6, 7, -1],
        )
        return {
            "api_responses": self.replies(),
            "sync_log": self.log(),
            "operator_requests": self.requests(),
            "deal_triggers": [
                row | {"product_id": product_id, "added_on": datetime(2024, 1, 1)}
                for row, product_id in zip(
                    triggers, [0, 1, *range(100, 106)], strict=True
                )
            ],
            "deal_links": [
                {
                    "invoice_vid": invoice,
                    "item_key": item,
                    "deal_id": 9,
                    "created_on": datetime(2024, 1, 1),
                }
                for invoice, item in sorted(sale_keys)
            ],
        }

    def next_day(self, sources: dict[str, list[dict]]) -> dict[str, list[dict]]:
        """Generate incremental rows (unchanged, updated or new), versioned API responses and lookup responses."""
        incremental_rows, calls = [], []
        for table, rows in sources.items():
            for row in self.rng.choices(rows, k=len(rows) // 2):
                changes = {
                    name: self.pick(rows)[name]
                    for name in self.rng.sample(list(row)[1:], self.pick([0, 1, 3]))
                }
                values = {
                    name: value
                    for name, value in (row | changes).items()
                    if name != "idd"
                }
                idd = row["idd"] + self.pick([0, 0, 0, 1_000_000, 2**29])
                incremental_rows.append(
                    make_next_day_row(table, idd, self.pick([values] * 9 + [None]))
                )
                calls += [
                    (table, version[source_table(table).record_key], idd)
                    for version in (row, values)
                ]
            calls += [
                (table, row[source_table(table).record_key], row["idd"]) for row in rows
            ]

        responses = [
            row | {"response_id": index} for index, row in enumerate(self.replies() * 3)
        ]
        for row in responses:
            if row["call_type"] not in ("category", "deal") and self.rng.random() < 0.9:
                row["source_table"], row["record_key"], row["version_idd"] = self.pick(
                    calls
                )
        lookups = self.rows(
            60,
            "lookup_id",
            answered_at=self.moments(),
            lookup_type=list(LOOKUP_BODIES),
            organization_id=[None, 21, 22, 23, -1],
            status_code=[*[200] * 8, 500, None],
        )
        lookups = [
            row | {"body": self.pick(LOOKUP_BODIES[row["lookup_type"]])}
            for row in lookups
        ]
        return {
            "next_rows": incremental_rows,
            "next_responses": responses + responses[:50],
            "lookup_responses": lookups + lookups[:9],
        }

    def replies(self) -> list[dict]:
        call_specs = [
            (
                "memberships",
                self.members,
                ["create", "edit", "custom_fields", "address"],
            ),
            ("services", self.services, ["create", "edit"]),
            ("services", sorted(set(self.categories[1:])), ["category"]),
            ("invoice_headers", self.invoices, ["create", "edit", "confirm"]),
            ("service_invoices", self.invoices, ["create", "edit", "confirm", "deal"]),
            ("invoice_items", self.items, ["deal"]),
            ("receipts", self.receipts, ["create", "edit"]),
        ]
        calls = [
            (table, key, call_type)
            for table, keys, call_types in call_specs
            for key in keys
            for call_type in call_types
        ]
        responses = self.rows(
            len(calls) * 2,
            "response_id",
            answered_at=self.moments(),
            status_code=[*[200] * 14, 299, 300, 404, 404, 499, 500, None],
            net_error=[None, "timeout", "connection", "other"],
            elapsed_ms=[None, 90_000, 2**31 - 1, *range(40)],
        )
        for row in responses:
            row["source_table"], row["record_key"], row["call_type"] = self.pick(calls)
            row["body"] = self.pick(
                DEAL_BODIES if row["call_type"] == "deal" else RESPONSE_BODIES
            )
        return responses + self.rng.choices(responses, k=200)

    def log(self) -> list[dict]:
        keys = [letter * 8 + "-0000-0000-0000-" + "0" * 12 for letter in "aAbg"]
        labels = [
            *(f"'x' (PK: {key})" for key in keys),
            f"(PK: {keys[0]})\n",
            "(PK: 12)",
            None,
            5,
        ]

        def generate_log_items() -> list:
            return [
                self.pick([{"item": self.pick(labels)}] * 5 + [labels[0], None])
                for _ in range(self.pick(range(4)))
            ]

        valid_details = [
            json.dumps(
                {
                    name: generate_log_items()
                    for name in ("synced_items", "failed_items", "skipped_items")
                }
            )
            for _ in range(20)
        ]
        invalid_details = [
            None,
            "[]",
            '{"failed_items": 3}',
            '{"synced_items": "[1]", "error": "API Error (5"}',
            valid_details[0][:-1],
        ]
        return self.rows(
            120,
            "log_id",
            job_id=["a", "a", "b", "b", "c", ""],
            logged_at=self.moments(),
            run_status=[
                "STARTED",
                "STARTED",
                "STARTED",
                "SUCCESS",
                "FAILURE",
                "FAILURE",
                "success",
            ],
            message=TEXTS,
            duration_s=[None, 0.5],
            details=valid_details + invalid_details,
        )

    def requests(self) -> list[dict]:
        def generate_mappings_payload() -> dict:
            field_choices = {
                "source_id": [None, "", "1", 1, "north", "x"],
                "source_name": [None, "", 4],
                "target_value": [None, "", "5", 0, " "],
            }
            entries = [
                {name: self.pick(choices) for name, choices in field_choices.items()}
                for _ in range(self.pick(range(4)))
            ]
            return {
                "mappings": self.pick(
                    [entries] * 5
                    + [[7, None, json.dumps(entries[:1])[1:-1], *entries], {}, None]
                ),
            }

        def generate_triggers_payload() -> dict:
            funnel_ids = [None, 0, "0", 12, " -3 ", "x", 1.5, True, "", "9" * 20]
            field_choices = {
                "id": [*range(12), "4", 4.5, None],
                "title": ["a", "", "b", "c", 7, None],
                "category": [None, "x", {"title": "c"}, {}, [{"title": "d"}]],
                "funnel_id": funnel_ids,
                "funnel_level_id": funnel_ids,
            }
            return {
                "products": [
                    {
                        name: self.pick(choices)
                        for name, choices in field_choices.items()
                    }
                    for _ in range(4)
                ]
            }

        keys_by_table = {
            "memberships": self.members[:20],
            "invoice_headers": self.invoices[:20],
            "receipts": self.receipts[:20],
        }
        keys_by_table |= {
            "invoice_items": self.items,
            "Receipts": self.receipts,
            None: self.receipts,
        }
        request_types = [
            "retry",
            "retry",
            "ignore",
            "ignore",
            "archive",
            "save_mappings",
            "save_triggers",
        ]
        requests = self.rows(
            300,
            "request_id",
            requested_at=self.moments(),
            request_type=request_types,
            subject=list(keys_by_table),
        )
        for row in requests:
            row["record_key"] = self.pick(keys_by_table[row["subject"]])
            if row["request_type"].startswith("save"):
                body = json.dumps(
                    generate_mappings_payload()
                    if row["request_type"] == "save_mappings"
                    else generate_triggers_payload()
                )
                row["body"] = self.pick(
                    [body] * 8 + [body[:-1], body + "}", f"[{body}]", None]
                )
                row["subject"] = self.pick(
                    [
                        "Gender",
                        "Organization",
                        "ProductUnit",
                        "Defaults",
                        "BankAccount",
                        None,
                    ]
                )
        return requests
