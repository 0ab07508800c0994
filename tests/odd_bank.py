"""A small banking dataset of edge cases. All names and malformed lines are synthetic test data.

The data is skewed: one account has a third of the transactions and one customer a third of the accounts.
Values are drawn from short lists so that ties, duplicate keys and boundary cases are common.
"""

import random
from datetime import date, datetime, timedelta

from ledgermill import schemas
from ledgermill.functions.missing import MISSING_MARKERS

NAN = float("nan")

NULL_LIKE_STRINGS = ["none", "Null", "na", "NAN", "?", " ", " NA", "NULL "]

EDGE_CASE_DATES = [
    *[
        "2023-01-01",
        "2023-01-02",
        "2024-12-30",
        "2024-02-29",
        "2021-01-04",
        "1970-01-01",
        "1582-10-10",
        "0999-12-31",
    ],
    *[
        "2023-02-29",
        "2024-04-31",
        "2024-13-01",
        "0000-00-00",
        "0000-01-01",
        "2024-1-5",
        "2024",
        "20240105",
        "pending",
    ],
    *[
        " 2024-01-05",
        "2024-01-05 ",
        "2024-01-05\n",
        "2024-01-5 ",
        "2024-01-5T",
        "2024-01-05 00:00:00",
        "+024-01-05",
    ],
    *["02024-1-05", "05/01/2024", "２０２４-01-05"],
]

AMOUNTS = [
    0.0,
    -0.0,
    -12.5,
    0.01,
    0.1,
    0.2,
    20.0,
    200.0,
    200.01,
    499.99,
    500.0,
    1000.0,
    1000.01,
    250000.0,
]

EDGE_CASE_TYPES = [
    "transfer",
    "fee",
    "Deposit",
    " deposit",
    "WITHDRAWAL\N{NO-BREAK SPACE}",
    "deposit\t",
    'memo, "a"\nbreak',
]

NAMES = [
    *[
        "Ann Lee",
        "ann  lee ",
        "Anne Lee",
        "Ann Le",
        "Ann Lea",
        "nAn Lee",
        "Ann\tLee",
        "A",
        "B",
        "  ",
    ],
    *["ÉVA", "éva", "eva", "𠮷田", "吉田", "田"],
    *[
        "Lee, Ann",
        'Ann "Al" Lee',
        '"',
        "back\\slash\\",
        'a\\"b',
        "two\nlines",
        "cr\rlf\r\nend",
        "#hash",
    ],
    *["Trust of " + "x" * 298 + middle + "y" * 300 for middle in ("xx", "xxz", "")],
]

EDGE_CASE_NUMBERS = ["$5", '"1,5"', "5.", ".5", "1e3", "+5", " 5", "-0.50", "NA"]

EDGE_CASE_LINES = [
    *["", " ", ",", ",,,,", ",,,,,", '"', '""', '"""', '"a"b,c', 'a"b,c', '"1", "2"'],
    '1,"open,2024-01-05,5,deposit',
    *[
        "1,acc_1",
        "T140,acc_1,2024-01-05,5,deposit",
        "1234567890123456789,acc_1,2024-01-05,5,deposit",
        "-1,acc_1",
    ],
    *[f"007,acc_1,2024-01-05,{amount},deposit" for amount in EDGE_CASE_NUMBERS],
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of all seven tables, keyed by table name."""
    generator = _DataGenerator(seed)
    transactions = generator.with_copies([generator.transaction() for _ in range(6000)])
    return {
        "bank_transactions": [*transactions, (None,) * 5],
        "bank_accounts": [
            *generator.accounts(),
            ("acc_0", "cust_0", "business", 1e6),
            (None,) * 4,
        ],
        "bank_customers": [
            *generator.customers(),
            ("cust_0", "Big Firm", "2024-08-01"),
            (None,) * 3,
        ],
        "account_extracts": generator.extracts(),
        "transaction_feed": generator.feed(transactions),
        "csv_lines": generator.csv_lines(),
        "reporting_periods": [
            (1, "month", date(2024, 7, 1), date(2024, 7, 31)),
            (2, "year", date(2023, 1, 2), date(2024, 12, 30)),
            (3, "review", date(2024, 2, 29), date(2024, 2, 29)),
            (4, "review", date(2024, 10, 1), None),
            (5, "quarter", date(2030, 1, 1), date(2030, 3, 31)),
            (6, "review", date(2025, 9, 1), date(2023, 9, 1)),
        ],
    }


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def rarely(self, probability: float, edge_cases: list, default: object) -> object:
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def text(self, value: str) -> str | None:
        return self.rarely(
            0.04,
            [
                None,
                None,
                *MISSING_MARKERS,
                *NULL_LIKE_STRINGS,
                value.upper(),
                value + " ",
            ],
            value,
        )

    def number(self, value: float) -> float | None:
        return self.rarely(0.03, [None, NAN], value)

    def day(self, num_dates: int) -> str | None:
        valid_date = date(2024, 12, 31) - timedelta(
            days=self.random.randrange(num_dates) * (360 // num_dates)
        )
        return self.text(self.rarely(0.08, EDGE_CASE_DATES, valid_date.isoformat()))

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.random.choices(rows, k=len(rows) // 8)

    def transaction(self, ids: int = 6000) -> tuple:
        return (
            self.rarely(0.02, [None], self.random.randrange(ids)),
            self.text(
                f"acc_{self.rarely(0.4, [0], int(self.random.expovariate(1 / 15)))}"
            ),
            self.day(360),
            self.number(
                self.rarely(0.5, AMOUNTS, round(self.random.lognormvariate(4, 2), 2))
            ),
            self.text(
                self.rarely(
                    0.1, EDGE_CASE_TYPES, self.random.choice(["deposit", "withdrawal"])
                )
            ),
        )

    def account(self, account_number: int) -> tuple:
        return (
            self.text(f"acc_{account_number}"),
            self.text(
                f"cust_{self.rarely(0.05, list(range(90)), account_number * (account_number % 3 > 0) % 90)}"
            ),
            self.text(self.rarely(0.1, ["savings"], "checking")),
            self.number(self.rarely(0.2, AMOUNTS, 10.1 * account_number // 1)),
        )

    def accounts(self) -> list[tuple]:
        account_numbers = [
            *self.random.sample(range(150), 140),
            *self.random.choices(range(150), k=25),
        ]
        return self.with_copies([self.account(number) for number in account_numbers])

    def customers(self) -> list[tuple]:
        customer_numbers = [
            *range(80),
            *range(100, 220),
            *self.random.choices(range(80), k=15),
        ]
        rows = [
            (
                self.text(f"cust_{number}"),
                self.text(self.random.choice(NAMES)),
                self.day(3),
            )
            for number in customer_numbers
        ]
        return self.with_copies(rows)

    def extracts(self) -> list[tuple]:
        extract_dates = [
            date(2024, 7, 31),
            date(2024, 8, 15),
            date(2024, 8, 31),
            date(2024, 10, 31),
            date(2024, 11, 30),
        ]
        return [
            (*row, extract_date)
            for extract_date in extract_dates
            for row in self.accounts()
        ]

    def feed(self, booked_transactions: list[tuple]) -> list[tuple]:
        """Generate feed records around the start of US daylight saving time, often exactly 30 minutes apart."""
        redelivered = [
            (self.rarely(0.5, [9999], row[0]), *row[1:])
            for row in self.random.choices(booked_transactions, k=200)
        ]
        records = self.with_copies(
            [*(self.transaction(ids=8000) for _ in range(3000)), *redelivered]
        )
        self.random.shuffle(records)
        sources = ["app", "app", "App", "NA", ""]

        def random_timestamp() -> datetime:
            offset = timedelta(
                minutes=10 * self.random.randrange(600),
                microseconds=self.rarely(0.2, [1, -1], 0),
            )
            return datetime(2025, 3, 7) + offset

        return [
            (index, random_timestamp(), self.random.choice(sources), *record)
            for index, record in enumerate(records)
        ]

    def csv_lines(self) -> list[tuple]:
        records = {
            "transactions": [self.transaction() for _ in range(400)],
            "accounts": self.accounts(),
            "customers": self.customers(),
        }
        lines = [("loans", "loans.csv", 1, "loan_id"), ("loans", "loans.csv", 2, "1")]
        lines.append(("accounts", "no_start.csv", 2, "a"))
        for dataset, schema in schemas.DATASETS.items():
            header = ",".join(schema.names)
            header_variants = [
                header,
                "\N{BYTE ORDER MARK}" + header,
                header.upper(),
                header + ",office",
                header + " ",
                "",
            ]
            lines.append((dataset, "only_header.csv", 1, header))
            for file_index, first_line in enumerate(header_variants):
                body = map(
                    self.csv_line,
                    self.random.choices(records[dataset], k=20 if file_index else 200),
                )
                file_lines = [first_line, *body, *EDGE_CASE_LINES, header]
                lines += [
                    (dataset, f"office_{file_index}.csv", line_number, text)
                    for line_number, text in enumerate(file_lines, 1)
                ]
        return [(line_id, *line) for line_id, line in enumerate(lines)]

    def csv_line(self, record: tuple) -> str:
        fields = ["" if value is None else str(value) for value in record]
        quote_all = self.random.random() < 0.2
        quoted_fields = ['"' + field.replace('"', '""') + '"' for field in fields]
        return ",".join(
            quoted if quote_all or set(field) & set('",\r\n') else field
            for field, quoted in zip(fields, quoted_fields)
        )
