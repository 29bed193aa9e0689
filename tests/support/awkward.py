"""Random edge-case tables that satisfy only the invariants the library relies on.

Values are sampled from short lists of boundary cases, so ties and duplicates are common, and one hot
key accounts for about a third of each table. All data, including the corrupted text, is synthetic.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from math import inf, nan
from random import Random

from auditloom.sources import sheets
from tests.support.tables import VALID_ROWS, TABLE_SCHEMAS
from tests.support.xlsx import make_workbook_record, make_sheet_workbook

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "N/A",
    "null",
    "-1.#QNAN",
    " ",
    "none",
    "DNP",
    "DNP",
    "dnp",
    "DNP ",
    "ＤＮＰ",
]
EDGE_CASE_AMOUNTS = [
    None,
    nan,
    inf,
    -inf,
    0.0,
    0.005,
    -0.005,
    0.1,
    0.125,
    12.5,
    -12.5,
    1e12,
    1.5e12,
]
NOTES = [
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "crlf\r\nkept",
    " padded ",
    "🏅 ملاحظة",
    "#1",
]
NOTES += ['""', '\\"', "long " * 3000, "long " * 3000 + "too"]
COUNTS = [
    "0",
    "0",
    "0",
    "-0",
    "+0.0",
    "1",
    "-1",
    "2.0",
    "1e0",
    " 0",
    "0\n",
    "٠",
    ".0",
    "two",
    "9" * 20,
]
DATE_STRINGS = [
    *(
        "2024-02-29",
        "2023-02-29",
        "2024-13-45",
        "0000-01-01",
        "0001-01-01",
        "1899-12-31",
        "2024-1-5",
    ),
    *(
        "2024-01-05\n",
        "2024-01-05\n\n",
        " 2024-01-05",
        "2024/01/05",
        "2024.1.5",
        "2024-01/05",
    ),
    *(
        "05/01/2024",
        "5.1.2024",
        "01/13/2024",
        "31-12-1899",
        "45000",
        "00001",
        "00002",
        "450000",
    ),
    *(
        "٢٠٢٤-٠١-٠٥",
        "۲۰۲۴-۰۱-۰۵",
        "2024-01-05 09:00:00",
        "2024-01-05 99:99:99",
        "2024-01-05T09:00:00",
    ),
]
ACCOUNTS = [
    "ZZ971000000013126700505",
    "zz97 1000 0000 1312 6700 505",
    "ZZ981000000013126700505",
]
ACCOUNTS += [
    "ZZ97" + "A" * 30,
    "ZZ97" + "1" * 31,
    "ZZ971000000013126700505\n",
    "ßZ971000000013126700505",
]
VENDORS = [
    "Northwind Kit",
    "NORTHWIND KIT.",
    "Northwind Kits",
    "Nortwind Kits",
    "Nortwind Kids",
    "--",
    "&",
]
VENDORS += [
    "Café Nine Co",
    "Cafe Nine Co",
    "CAFÉ NINE CO",
    "abcdefg",
    "abcdefgh",
    "abcdefgi",
    "bacdefgh",
]
VENDORS += [
    "شركة الاختبار",
    "شركه الاختبار",
    "𝒜bcdefghij",
    "Abcdefghij",
    "ab" * 40,
    "ab" * 40 + "c",
]
PAYMENT_TERMS = [
    "Z030",
    "Z030",
    "Z120",
    "Z000",
    "Z-5",
    "Z+7",
    "7",
    "Z7 ",
    "Z 7",
    "CASH",
    "Z٣٠",
    "3\n",
    "Z-1",
]
FIELDS = [
    "0",
    "1010",
    "-7",
    "+7",
    "1.50",
    '"12"',
    "",
    '""',
    "N/A",
    '"N/A"',
    "1,000",
    '"1,000"',
    "5-",
    " 5",
]
FIELDS += [
    "9223372036854775807",
    "9223372036854775808",
    '"a ""b"", c"',
    'a"b',
    '"a"b',
    '"open',
    "1e3",
]

ValuePool = Sequence | Callable[[], object]


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def pick(self, pool: ValuePool) -> object:
        return pool() if callable(pool) else self.random.choice(pool)

    def mix(self, *weighted_pools: tuple[float, ValuePool]) -> ValuePool:
        weights, pools = zip(*weighted_pools)
        return lambda: self.pick(self.random.choices(pools, weights)[0])

    def key(self, prefix: str, cardinality: int) -> ValuePool:
        """Return a skewed pool of string keys with one hot key."""
        return self.mix(
            (3, [f"{prefix}0"]),
            (5, [f"{prefix}{n}" for n in range(cardinality)]),
            (1, EDGE_CASE_TEXTS),
        )

    def moment(self) -> datetime:
        """Sample a timestamp near a DST transition. Samples are often exactly a day or a week apart."""
        hours = self.pick([0, 0, 0, 2.5, 12])
        return datetime(2024, 3, 10) + timedelta(
            self.pick([-30, -7, -1, 0, 0, 1, 7, 8, 30]), hours=hours
        )

    def arrival(self) -> datetime:
        month_start = datetime(2024, self.pick([4, 5, 7, 10, 11]), 1)
        return month_start + self.pick(
            [timedelta(0), timedelta(microseconds=-1), timedelta(2), timedelta(-28)]
        )

    def period(self) -> date | None:
        return self.pick(
            [None, *(date(2024, month, 1) for month in (1, 2, 3, 5, 6, 7, 8))]
        )

    def sheet(
        self,
        name: str,
        count: int,
        override_rate: float,
        base_pools: dict,
        override_pools: dict,
    ) -> list[dict]:
        """Generate random variants of the valid row, plus blanks and duplicates, with shuffled, non-contiguous IDs."""
        rows: list[dict] = []
        for _ in range(count):
            random_value = self.random.random()
            pools = base_pools | {
                k: pool
                for k, pool in override_pools.items()
                if self.random.random() < override_rate
            }
            row = VALID_ROWS[name] | {
                column: self.pick(pool) for column, pool in pools.items()
            }
            if random_value < 0.06:
                row = dict(self.random.sample(list(row.items()), self.pick([0, 0, 1])))
            rows.append(self.pick(rows) if rows and random_value > 0.9 else row)
        ids = self.random.sample(
            [-(2**63), 2**63 - 1, 2**62, 2**62 + 1, *range(-5, count + 20)], count
        )
        return [
            row | {"row_id": row_id, "loaded_at": self.arrival()}
            for row, row_id in zip(rows, ids)
        ]

    def sport_events(self, count: int) -> list[dict]:
        dates = self.mix((1, [None]), (6, self.moment))
        base_pools = {
            "event_category_id": self.key("C", 40),
            "event_start_date": dates,
            "event_end_date": dates,
        }
        base_pools |= dict.fromkeys(
            sheets.MEDAL_COLUMNS, self.mix((4, ["0"]), (4, ["DNP"]), (2, COUNTS))
        )
        override_pools = dict.fromkeys(
            sheets.SPORT_EVENTS.columns_of("string")[1:], EDGE_CASE_TEXTS
        )
        return self.sheet("sport_events", count, 0.1, base_pools, override_pools)

    def players(self, count: int) -> list[dict]:
        date_strings = self.mix(
            (8, lambda: str(self.moment()).removesuffix(" 00:00:00")), (1, DATE_STRINGS)
        )
        base_pools = {
            "player_event_category_id": self.key("C", 50),
            "player_gender": ["Male", "Female", "male"],
            "player_dob": DATE_STRINGS,
            "player_age": ["4", "5", "17", "25.5", "80", "81"],
            "player_height_cm": ["1.8", "100", "171", "+180", "230", "180 cm"],
            "player_weight_kg": ["DNP", None, "19", "20", "66.6", "90", "200", "70kg"],
            "player_bmi": COUNTS,
            "player_sport_en": ["Judo", "Chess", "judo"],
            "player_sport_ar": ["جودو", "شطرنج", "ﺟﻮﺩﻭ", "🥋"],
            "player_team": self.key("Team ", 4),
            "player_contract_signing_date": date_strings,
            "player_contract_end_date": date_strings,
            "player_notes_ar": NOTES,
            "player_notes_en": NOTES,
        }
        return self.sheet(
            "players",
            count,
            0.15,
            base_pools,
            dict.fromkeys(sheets.PLAYERS.columns, EDGE_CASE_TEXTS),
        )

    def payroll(self, count: int) -> list[dict]:
        base_pools = {
            "empl_id": self.mix((3, [1]), (6, range(-3, 90)), (0.5, [None])),
            "company_description": self.key("Club ", 60),
            "pay_period": self.period,
            "iban": self.mix(
                (1, ["ZZ1", "zz 1"]), (6, lambda: f"ZZ{self.random.randrange(900)}")
            ),
            "emirates_id": lambda: f"ZZ{self.random.randrange(2000)}",
        }
        override_pools = {
            **dict.fromkeys(
                ("over_time", "match_fee", "gross_salary"), EDGE_CASE_AMOUNTS
            ),
            **dict.fromkeys(sheets.CONTACT_COLUMNS, EDGE_CASE_TEXTS),
            **dict.fromkeys(
                sheets.PAYROLL_DATE_COLUMNS, DATE_STRINGS + EDGE_CASE_TEXTS[:4]
            ),
            "iban": ACCOUNTS + EDGE_CASE_TEXTS,
        }
        return self.sheet("payroll", count, 0.12, base_pools, override_pools)

    def trial_balance(self, count: int) -> list[dict]:
        account_types = [
            "Asset",
            "Liability",
            "Revenue",
            "Expense",
            "Equity",
            "Other System/Control Accounts",
        ]
        base_pools = {
            "company_code": self.mix(
                (3, [1010]), (6, range(1008, 1020)), (0.3, [None])
            ),
            "account_type": account_types,
            "fiscal_period": self.period,
            "account_name": ["Cash box", "Fees, due", "9 lives", None, *NOTES[:5]],
        }
        override_pools = {
            **dict.fromkeys(
                ("debit_balance", "credit_balance", "ending_balance"), EDGE_CASE_AMOUNTS
            ),
            "starting_balance": [None, 1, -(2**63)],
            "account_type": ["asset", "Asset ", *EDGE_CASE_TEXTS],
        }
        return self.sheet("trial_balance", count, 0.08, base_pools, override_pools)

    def vendor_payments(self, count: int) -> list[dict]:
        base_pools = {
            "purchase_requisition": [None, 1, 1, 2],
            "purchase_order": [None, 1, 1, 1, 2, 3],
            "name_1": self.mix((1, VENDORS[:1]), (2, VENDORS)),
            "invoice_date": self.moment,
            "payment_date": self.moment,
            "payt": PAYMENT_TERMS,
            "payment_year": [2024, 2024, 2023, None],
            "line_amount": [10.0, 10.0, 12.5],
        }
        edge_case_dates = [
            None,
            datetime(1, 1, 1),
            datetime(9999, 11, 30),
            datetime(2024, 3, 17, 0, 0, 0, 1),
        ]
        override_pools = {
            **dict.fromkeys(("name_1", "payt"), EDGE_CASE_TEXTS),
            **dict.fromkeys(("invoice_date", "payment_date"), edge_case_dates),
            "line_amount": EDGE_CASE_AMOUNTS,
            "item_text": NOTES + EDGE_CASE_TEXTS,
        }
        return self.sheet("vendor_payments", count, 0.08, base_pools, override_pools)

    def redelivered(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = (
            rows
            + self.random.choices(rows, k=len(rows) // 5)
            + rows[:1] * (len(rows) // 2)
        )
        return self.random.sample(rows_with_duplicates, len(rows_with_duplicates))

    def payroll_fixes(self, payroll: list[dict]) -> list[dict]:
        row_ids = self.mix(
            (1, [payroll[0]["row_id"]]),
            (6, [row["row_id"] for row in payroll]),
            (1, [-99]),
        )
        pools = {
            "row_id": row_ids,
            "fix_kind": self.mix((12, ["set"]), (1, ["delete", "SET", "comment"])),
            "target_column": [
                *sheets.CONTACT_COLUMNS,
                "iban",
                "IBAN",
                "gross_salary",
                None,
            ],
            "new_value": ["ZZ1", "ZZ2", "other", *EDGE_CASE_TEXTS[:7]],
            "fixed_at": self.moment,
        }
        fixes = [
            {"fix_id": n, **{k: self.pick(pool) for k, pool in pools.items()}}
            for n in range(400)
        ]
        return self.redelivered(fixes)

    def reply_body(self) -> str | None:
        choice = {
            "message": {
                "content": self.pick([*NOTES[:8], "", None, 7, ["list"], {"a": "b"}])
            },
            "finish_reason": self.pick(["stop", "length", "LENGTH", None, 3]),
        }
        choices = self.pick(
            [[choice], [choice], [choice, "second"], [None, choice], [], choice]
        )
        body = json.dumps({"choices": choices}, ensure_ascii=self.pick([True, False]))
        malformed_bodies = [
            body[:-1],
            body + " x",
            body + body,
            body + "]",
            body + ",1",
            f"[{body}]",
            "",
            None,
        ]
        return self.pick(
            self.mix(
                (3, [body, f" {body}\n"]),
                (1, [*malformed_bodies, body.replace('"', "'")]),
            )
        )

    def model_replies(self) -> list[dict]:
        pools = {
            "request_id": self.mix((1, [0]), (2, range(90))),
            "subject": ["payroll"],
            "received_at": self.moment,
            "http_status": [200, 200, 200, 200, 429, None],
            "reply_body": self.reply_body,
        }
        replies = [
            {"reply_id": n, **{k: self.pick(pool) for k, pool in pools.items()}}
            for n in range(300)
        ]
        return self.redelivered(replies)

    def ledger_exports(self) -> list[dict]:
        sample_field = self.mix((5, ["0"]), (1, FIELDS))
        sample_line = self.mix(
            (
                12,
                lambda: ",".join(
                    sample_field() for _ in range(self.pick([7] * 9 + [6, 8]))
                ),
            ),
            (
                1,
                [
                    "",
                    " ",
                    "End of report",
                    '1,"' + 'a""' * 9000 + '",x,0,0,0,0',
                    '1,"a\nb",x,0,0,0,0\n',
                ],
            ),
        )
        line_counts = {-1: 1, 3: 200, 4: 2, 7: 90, 2**62: 60}
        line_keys = [
            (file_id, 1 + 2 * n)
            for file_id, count in line_counts.items()
            for n in range(count)
        ]
        self.random.shuffle(line_keys)
        return [
            {"file_id": file_id, "line_no": n, "line_text": sample_line()}
            for file_id, n in line_keys
        ]

    def declared_rules(self) -> list[dict]:
        rules = []
        for rule_id in range(80):
            table = self.pick([*sheets.SHEETS] * 4 + ["workbooks"])
            column = self.pick([*TABLE_SCHEMAS[table], "ROW_ID", "a`b"])
            is_numeric = TABLE_SCHEMAS[table].get(column) in ("bigint", "double")
            kinds = (
                ["at_least", "at_most"]
                if is_numeric
                else ["differs", "one_of", "shaped"]
            )
            arguments = (
                ["0", "0.5", "-0.005", "1009.5"]
                if is_numeric
                else ["DNP", "given|DNP|", "9", "it's"]
            )
            rules.append(
                {
                    "rule_id": rule_id,
                    "target_table": table,
                    "kind": self.pick(
                        [*kinds, *kinds, "present", "at_most", "PRESENT"]
                    ),
                    "target_column": column,
                    "argument": self.pick(
                        [*arguments, *arguments, None, "1e3", "9" * 45]
                    ),
                    "when_column": self.pick(
                        self.mix((3, [None]), (1, [*TABLE_SCHEMAS[table], "absent"]))
                    ),
                    "when_value": self.pick(["DNP", "given", "Z030", "N/A", None]),
                    "message": f"Message {rule_id % 7}",
                }
            )
        return rules

    def workbooks(self) -> list[dict]:
        files = []
        for file_id, (name, sheet) in enumerate([*sheets.SHEETS.items()] * 2):
            content = make_sheet_workbook(getattr(self, name)(12), sheet.columns)
            files.append(
                make_workbook_record(
                    file_id, content, name, f"{name}.xlsx", self.arrival()
                )
            )
        return [
            *files,
            make_workbook_record(98, b""),
            make_workbook_record(99, files[0]["file_bytes"][:-30]),
        ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    payroll = generator.payroll(500)
    return {
        "sport_events": generator.sport_events(900),
        "payroll": payroll,
        "players": generator.players(300),
        "trial_balance": generator.trial_balance(600),
        "vendor_payments": generator.vendor_payments(800),
        "workbooks": generator.workbooks(),
        "ledger_exports": generator.ledger_exports(),
        "payroll_fixes": generator.payroll_fixes(payroll),
        "model_replies": generator.model_replies(),
        "declared_rules": generator.declared_rules(),
    }
