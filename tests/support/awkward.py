"""Small synthetic input tables that exercise edge cases in the jobs.

The data is skewed: a third of the rows belong to one account. Timestamps fall on a coarse grid with up to one
microsecond of jitter, so ties and exact window boundaries are common. Corrections change a transaction's
customer and timestamp, rows arrive out of order, and every nullable column contains nulls. All names, contact
details and malformed texts are fictitious.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import date, datetime, timedelta
from random import Random

from cardsift.policy import DECISIONS, PATTERNS
from cardsift.sources.schemas import (
    CARDHOLDERS,
    FRAUD_CASES,
    FRAUD_TYPES,
    MERCHANTS,
    TRANSACTIONS,
    Feed,
)

# Day offset 120 is the start of daylight saving time in North America.
START_DATE = datetime(2024, 11, 9)
DAY_OFFSETS = (0, 1, 2, 3, 7, 14, 30, 90, 120, 121, 134, 365, 366)
MINUTE_OFFSETS = (120, 125, 135, 150, 150, 165, 270, 360, 420, 450)

CUSTOMER_IDS = [f"C{index:02d}" for index in range(12)] + ["Cé", "C😀", "C\uffee"]
MERCHANT_IDS = [f"M{index:02d}" for index in range(16)]
AMOUNTS = (
    "0.01",
    "0.49",
    "1.99",
    "1.99",
    "2.50",
    "9.49",
    "9.50",
    "9.99",
    "10.00",
    "0.00",
    "-4.99",
    "-2000.00",
)
LARGE_AMOUNTS = ("99.50", "500.00", "500.01", "1000.00", "1000.01", "3000.00")
MCCS = (
    "5411",
    "6051",
    "6051",
    "4829",
    "5815",
    "5816",
    "5944",
    "3000",
    "3299",
    "3300",
    "3501",
    "7011",
    "4121",
    "4511",
)
MALFORMED_MCCS = ("30000", "31ab", "300", " 6051", "3100\n")
COUNTRIES = ("US", "US", "US", "FR", "JP", "NA", "CY", "TH", "us")
IP_ADDRESSES = (
    "10.0.0.1",
    "10.0.255.255",
    "10.1.0.0",
    "11.0.0.0",
    "010.000.000.009",
    "0.0.0.0",
    "255.255.255.255",
)
INVALID_IP_ADDRESSES = (
    "N/A",
    "256.1.1.1",
    "1.2.3",
    "1.2.3.4:80",
    " 10.0.0.1",
    "10.0.0.1\n",
    "::1",
    "١.٢.٣.٤",
    "",
)
NAMES = (
    "Ada Test",
    "Émile d'Essai (Sr.)",
    "Q. \\E $1 [x]",
    "   ",
    "Øre, Prøve",
    "email",
)
TIME_ZONES = (
    "America/New_York",
    "Asia/Kolkata",
    "UTC",
    "Nowhere/Unset",
    "+02:00",
    "PST",
    "europe/berlin",
    None,
    "EST",
)
WORDS = (
    "card",
    "Tiny",
    "CHARGES",
    "café",
    "foreign",
    "night",
    "42",
    "coin",
    "reset",
    "under_score",
    "unseen",
)

# Templates for responses that are close to a single strict JSON object; {} is a placeholder for a valid object.
JSON_WRAPPER_TEMPLATES = (
    " \n{}\t",
    "[{}]",
    "Sure: {}",
    "{} done",
    "{}{}",
    "{},{}",
    "{}]",
    "```{}```",
    "\ufeff{}",
)

INVALID_FIELD_VALUES = (
    *(
        "null",
        "true",
        "90.0",
        "9e1",
        "101",
        "-1",
        "4294967386",
        '"90"',
        '""',
        '"dismiss"',
        "{}",
        '{"a":1,"a":2}',
    ),
    *(
        '["a","a"]',
        '["a",1]',
        "[null]",
        '[["a"]]',
        '["ESCALATE"]',
        "'NONE'",
        "NaN",
        "090",
        '"a\tb"',
        '"a\\qb"',
        "[1,]",
    ),
    *(json.dumps("x" * 1501), json.dumps("[]")),
)


def generate_edge_case_tables(
    seed: int, num_transactions: int = 1500
) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    ids = [f"T{index:04d}" for index in range(num_transactions)]
    ids += [
        "TXN_TEST1",
        "TXN-TEST",
        "TXNTEST1",
        "txn_test1",
        'T"quoted", id',
        "T\r\nsplit",
        " T ",
        "#T",
        "T" * 31,
    ]
    tables = {
        "card_transactions": generator.loaded(ids, generator.transaction),
        "cardholders": generator.loaded(
            CUSTOMER_IDS[:11] + CUSTOMER_IDS[12:] + ["C98", "C99"], generator.cardholder
        ),
        "merchants": generator.loaded(MERCHANT_IDS[:-2], generator.merchant),
        "fraud_cases": generator.loaded(
            [f"F{index:03d}" for index in range(70)], generator.case
        ),
        "account_events": generator.replayed(
            [generator.event(index) for index in range(500)]
        ),
        "agent_runs": generator.replayed(
            [
                generator.run(index, generator.choice(ids[:500] + ["gone"]))
                for index in range(500)
            ]
        ),
        "analyst_verdicts": [
            generator.verdict(index, generator.choice(ids)) for index in range(900)
        ],
        "ip_ranges": generator.replayed(generator.ranges()),
        "home_zones": [
            {"home_country": country, "home_city": f"City{index}", "time_zone": zone}
            for country in ("US", "FR")
            for index, zone in enumerate(TIME_ZONES)
        ],
        "playbook_docs": [
            {
                "doc_id": f"D{index}",
                "pattern_id": generator.choice([*PATTERNS, None]),
                "body": body,
            }
            for index, body in enumerate(
                [
                    None,
                    "",
                    "card night",
                    "card night",
                    *(generator.text(WORDS[:-1]) for _ in range(6)),
                ]
            )
        ],
    }
    return tables | {"landing_files": generator.uploads(ids)}


class _EdgeCaseGenerator(Random):
    def moment(self, exact: bool = False) -> datetime:
        jitter = 0 if exact else self.choice((0, 0, 0, 0, 1, -1))
        return START_DATE + timedelta(
            days=self.choice(DAY_OFFSETS),
            minutes=self.choice(MINUTE_OFFSETS),
            microseconds=jitter,
        )

    def load_time(self) -> datetime:
        day = self.choice(
            [datetime(2025, month, 1) for month in (1, 1, 1, 4, 7, 10, 12)]
        )
        return day + timedelta(
            minutes=self.choice((0, 0, 55, 60, 115)),
            microseconds=self.choice((0, 0, -1)),
        )

    def customer(self) -> str:
        return CUSTOMER_IDS[0] if self.random() < 0.33 else self.choice(CUSTOMER_IDS)

    def device(self, customer_id: str) -> str:
        if self.random() < 0.006:
            return self.choice(("shared1", "shared2", "shared3", "shared4", ""))
        return self.choice(
            (
                "SYSTEM",
                f"{customer_id}-a",
                f"{customer_id}-a",
                f"{customer_id}-{self.randrange(60)}",
            )
        )

    def text(self, words: tuple[str, ...]) -> str:
        return self.choice((" ", ", ", "\n", "\r\n", '" ')).join(
            self.choices(words, k=self.randrange(1, 12))
        )

    def holes(self, row: dict, null_rate: float = 0.03) -> dict:
        return {
            name: None if self.random() < null_rate else value
            for name, value in row.items()
        }

    def replayed(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 12)
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def loaded(self, ids: list[str], make_row) -> list[dict]:
        """Generate a row per ID, plus single-column or full-row corrections and exact duplicates."""
        rows = [make_row(key) for key in ids]
        for row in self.choices(rows, k=len(rows) // 4):
            key_column, *columns = row
            new_row = make_row(row[key_column])
            changed_column = self.choice([*columns, *["amount_usd"] * 15])
            rows.append(
                row | {changed_column: new_row[changed_column]}
                if changed_column in new_row and self.random() < 0.7
                else new_row
            )
        self.shuffle(rows)
        return self.replayed(
            [
                row | {"loaded_at": self.load_time(), "load_seq": seq}
                for seq, row in enumerate(rows)
            ]
        )

    def transaction(self, transaction_id: str) -> dict:
        customer_id = self.customer()
        row = {
            "customer_id": customer_id,
            "merchant_id": self.choice(MERCHANT_IDS),
            "amount_usd": self.choice(AMOUNTS + LARGE_AMOUNTS),
            "currency": self.choice(("USD", "EUR", "TOO-LONG-CODE")),
            "transaction_ts": self.moment(),
            "channel": self.choice(("ONLINE", "ATM", "online")),
            "card_present": self.random() < 0.6,
            "ip_address": self.choice(IP_ADDRESSES + INVALID_IP_ADDRESSES),
            "ip_country": self.choice(COUNTRIES),
            "mcc_code": self.choice(MCCS + MCCS + MALFORMED_MCCS),
            "authorization_status": self.choice(
                ("APPROVED", "APPROVED", "DECLINED", "PENDING_REVIEW", "approved")
            ),
            "risk_score": self.choice((-1, 5, 69, 70, 70, 80, 94, 95, 100, 101)),
            "initial_decision": self.choice(
                ("REVIEW", "REVIEW", "REVIEW", "APPROVE", "DECLINE", "REVIEW ")
            ),
        }
        device = self.holes({"device_id": self.device(customer_id)}, 0.003)
        return {"transaction_id": transaction_id} | self.holes(row) | device

    def cardholder(self, customer_id: str) -> dict:
        row = {
            "full_name": self.choice(NAMES),
            "email": self.choice(("a{}@test.example", "A{}@Test.Example", "")).format(
                self.randrange(20)
            ),
            "phone": self.choice(
                ("+9990000{:03d}", "+9990000{:03d}", "shared1", "")
            ).format(self.randrange(30)),
            "date_of_birth": self.choice(
                (
                    date(1960, 2, 29),
                    date(1960, 3, 9),
                    date(1950, 1, 1),
                    date(2000, 3, 10),
                    date(2026, 5, 5),
                )
            ),
            "home_city": f"City{self.choice((0, 1, 2, self.randrange(10)))}",
            "home_country": self.choice(("US", "US", "FR")),
            "account_open_date": self.choice(
                (date(2010, 1, 1), date(2024, 3, 9), date(2025, 6, 1))
            ),
            "avg_monthly_spend_usd": self.choice(("0.00", "100.00", "200.00")),
            "customer_tier": self.choice(
                ("GOLD", "PLATINUM", "PLATINUM", "STANDARD", "gold")
            ),
            "kyc_status": self.choice(("VERIFIED", "UNKNOWN")),
            "risk_tier": "LOW",
        }
        return {"customer_id": customer_id} | self.holes(
            row, 0 if customer_id == CUSTOMER_IDS[0] else 0.08
        )

    def merchant(self, merchant_id: str) -> dict:
        row = {
            "merchant_name": self.choice(
                ('The "Test" Shop, Ltd', "é" * 150, "é" * 151)
            ),
            "merchant_category": "Tests",
            "mcc_code": self.choice(("5815", "5816", "5411")),
            "city": "Various",
            "country": self.choice(COUNTRIES),
            "registered_date": self.choice(
                (
                    date(2024, 3, 31),
                    date(2024, 4, 1),
                    date(2025, 1, 31),
                    date(2025, 2, 1),
                    date(2001, 1, 1),
                )
            ),
            "chargeback_rate_pct": self.choice(("0.10", "1.00", "1.01")),
            "merchant_risk_rating": self.choice(("LOW", "HIGH", " HIGH")),
            "is_high_risk_category": self.random() < 0.3,
        }
        return {"merchant_id": merchant_id} | self.holes(row, 0.08)

    def note(self) -> str:
        contacts = (
            "a.b+c@test.example.",
            "x@y",
            "a@b.c_d@e.f",
            "+9990001234",
            "+999000",
            "+9990001@t.example",
        )
        return self.text(
            WORDS + contacts + NAMES + tuple(name.upper() for name in NAMES)
        )

    def case(self, case_id: str) -> dict:
        row = {
            "customer_id": self.choice((*CUSTOMER_IDS[:5], "anonymous")),
            "fraud_type": self.choice(
                (*FRAUD_TYPES[:4], *FRAUD_TYPES, "UNKNOWN", "card_testing")
            ),
            "first_fraud_txn_ts": self.moment(),
            "detected_at_ts": self.moment(),
            "total_loss_usd": self.choice(
                ("1.00", "2.98", "500.00", "500.00", "1500.00", "999.99", "4500.00")
            ),
            "num_fraudulent_txns": self.randrange(9),
            "resolution": self.choice(("WRITTEN_OFF", "DISPUTED", "written_off")),
            "root_cause_summary": self.note(),
        }
        return {"case_id": case_id} | self.holes(row, 0.06)

    def event(self, event_id: int) -> dict:
        customer_id = self.customer()
        event_types = (
            "LOGIN",
            "PASSWORD_RESET",
            "SIM_SWAP",
            "DEVICE_ENROLLED",
            "DEVICE_CONFIRMED",
            "INBOUND_TRANSFER",
            "sim_swap",
        )
        row = {
            "customer_id": customer_id,
            "event_ts": self.moment(),
            "event_type": self.choice(event_types),
            "device_id": self.device(customer_id),
            "amount_usd": self.choice((*LARGE_AMOUNTS, None, None)),
        }
        return {"event_id": event_id, "loaded_at": self.load_time()} | self.holes(row)

    def response(self) -> str:
        fields = {
            "decision": json.dumps(self.choice(DECISIONS)),
            "confidence": self.choice(("0", "89", "90", "91", "92", "99", "100")),
            "pattern_matched": json.dumps(self.choice(PATTERNS)),
            "justification": json.dumps(
                self.choice((self.note(), self.note(), "😀" * 1500)),
                ensure_ascii=self.random() < 0.5,
            ),
            "tools_used": json.dumps(
                self.sample(("search", "Search", "history", ""), self.randrange(4))
            ),
        }
        pairs = [
            (key, self.choice(INVALID_FIELD_VALUES) if self.random() < 0.07 else value)
            for key, value in fields.items()
        ]
        pairs = self.choice(
            [pairs] * 20
            + [pairs[1:], pairs + pairs[:1], [*pairs, ("Decision", "1")], []]
        )
        self.shuffle(pairs)
        text = "{" + ",\n ".join(f'"{key}" : {value}' for key, value in pairs) + "}"
        return self.choice(
            [text] * 15
            + [self.choice(JSON_WRAPPER_TEMPLATES).replace("{}", text)] * 3
            + [text[:-1], ""]
        )

    def run(self, run_id: int, transaction_id: str) -> dict:
        started_at = self.load_time() + timedelta(seconds=self.choice((0, 90, 90, 91)))
        tool_calls = [
            self.holes({"tool": self.choice(WORDS), "millis": self.randrange(3)}, 0.2)
            for _ in range(self.randrange(4))
        ]
        row = {
            "model": self.choice(("compact", "large", "Large", "UNKNOWN")),
            "finished_at": started_at
            + timedelta(milliseconds=self.choice((0, 1500, 300_000, -5))),
            "response": self.response(),
            "tool_calls": tool_calls + [None] * (self.random() < 0.1),
            "cost_usd": self.choice(("0.0031", "0.0500")),
        }
        return {
            "run_id": run_id,
            "transaction_id": transaction_id,
            "started_at": started_at,
        } | self.holes(row, 0.06)

    def verdict(self, verdict_id: int, transaction_id: str) -> dict:
        decision = self.choice((*DECISIONS, *DECISIONS, "dismiss", None))
        return {
            "verdict_id": verdict_id,
            "transaction_id": transaction_id,
            "decision": decision,
        }

    def ranges(self) -> list[dict]:
        base_ip = 10 * 2**24
        ip_ranges = [
            (base_ip + 1, base_ip + 1, "TOR"),
            (base_ip + 2, base_ip + 65535, "VPN"),
            (base_ip + 9, base_ip + 20, "VPN"),
            (base_ip + 65535, base_ip + 2**24 - 1, "DATACENTER"),
            (-5, 0, "TOR"),
            (2**32 - 1, 2**40, "VPN"),
            (2**32, 0, "TOR"),
            (0, None, "DATACENTER"),
            (0, 2**32, "MOBILE"),
            (0, 2**32, "tor"),
            (0, 2**32, None),
        ]
        return [
            dict(zip(("first_ip", "last_ip", "kind"), ip_range))
            for ip_range in ip_ranges
        ]

    def uploads(self, transaction_ids: list[str]) -> list[dict]:
        def make_transactions_csv() -> str:
            ids = self.sample(transaction_ids, 40) + [
                f"N{self.randrange(30)}" for _ in range(40)
            ]
            return self.csv_file(
                TRANSACTIONS,
                [
                    self.transaction(key) | {"transaction_ts": self.moment(True)}
                    for key in ids
                ],
            )

        duplicate_csv = make_transactions_csv()
        files = {
            "transactions/a.csv": duplicate_csv,
            "transactions/resent/a.csv": duplicate_csv,
            "transactions/_odd name [1]+%20:é.csv": make_transactions_csv(),
            "transactions/../escape.csv": make_transactions_csv(),
            "transactions/b=1/.c.csv.gz": make_transactions_csv(),
            "transactions/empty.csv": "",
            "transactions/header.csv": "\ufeffTRANSACTION_ID,CUSTOMER_ID",
            "customers/a.csv": self.csv_file(
                CARDHOLDERS,
                [self.cardholder(key) for key in ("C11", "C11", "C03", "C50")],
            ),
            "merchants/a.csv": self.csv_file(
                MERCHANTS, [self.merchant(key) for key in MERCHANT_IDS[-3:] * 2]
            ),
            "historical_fraud_cases/a.csv": self.csv_file(
                FRAUD_CASES, [self.case(f"G{n}") for n in range(30)]
            ),
            "Transactions/a.csv": duplicate_csv,
            "transactions_old/a.csv": duplicate_csv,
            "transactions": "é",
        }
        modified_times = [
            datetime(2026, 2, 1, 1, 30) + timedelta(minutes=minutes)
            for minutes in (-31, -30, 0, 0, 30)
        ]
        return [
            {
                "file_path": path,
                "modified_at": self.choice(modified_times),
                "content": text,
            }
            for path, text in files.items()
        ]

    def csv_file(self, feed: Feed, rows: list[dict]) -> str:
        dirty_values = (
            "",
            " 1",
            "1e2",
            "+1",
            "1.",
            ".5",
            "7.0",
            "1.500",
            "1.505",
            "99999999999999999999",
            "yes",
            "tRuE",
        )
        dirty_values += (
            "2025-02-30",
            "2025-1-1",
            "2025-02-30 00:00:00",
            "2025-01-01 24:00:00",
            "2025-01-01T00:00:00",
        )
        buffer = io.StringIO()
        line_ending = self.choice(("\n", "\r\n"))
        writer = csv.writer(
            buffer,
            lineterminator=line_ending,
            quoting=self.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL)),
        )
        writer.writerow(feed.columns)
        for row in rows:
            values = [
                self.choice(dirty_values) if self.random() < 0.03 else row[name]
                for name in feed.columns
            ]
            writer.writerow(
                self.choice([values] * 20 + [values[:-1], [*values, ""], [], [" "]])
            )
        return buffer.getvalue().removesuffix(self.choice((line_ending, "")))
