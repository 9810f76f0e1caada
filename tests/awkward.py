"""A small edge-case dataset with frequent malformed values and key collisions.

All data, including the names, card numbers and deliberately corrupted text, is synthetic and was
created for the tests.
"""

import random
from datetime import datetime
from decimal import Decimal

TRANSACTION_ID = "7C41F0E1-5A1E-4B0B-9D3E-0A62CE5B8D42"

TEXTS = [
    "",
    " ",
    "Ann",
    "ann",
    " Ann ",
    'a "b", c',
    "x;y",
    "back\\",
    "two\nlines",
    "a\r\nb",
]
TEXTS += ["#1", "Émile", "東京", "\U0001f600", "～", "null", '"', "long " * 20]
TIMES = [
    "2015-04-29 00:00:00",
    "2018-07-20T23:59:59Z",
    " 2024-03-13 10:00:00 ",
    "",
    "13/03/2024",
]
TIMES += [
    "2022-03-11 06:00:00-18:00",
    "2022-03-13 17:59:59+18:00",
    "2022-03-12 12:00:00+18:01",
]
TIMES += [
    "2021-12-31 23:30:00-02:00",
    "2022-01-01 00:29:59+00:30",
    "2020-12-31 23:45:00-00:30",
]
TIMES += [
    "2021-02-29 00:00:00",
    "2021-06-01 24:00:00",
    "2021-06-01 10:00:60",
    "2021-06-01",
]
TIMES += [
    "0000-01-01 00:00:00",
    "1500-03-01 00:00:00",
    "2021-06-01 10:00:00\n",
    "2021-6-1 1:2:3",
]
TIMES += ["2021-09-26 02:30:00", "2021-06-01 10:00:00.5", "2021-06-01 10:00:00 UTC"]
AMOUNTS = [
    "100",
    "200.00",
    "200.005",
    "99.995",
    "+150.5",
    " 375 ",
    "-0.005",
    "-12.345",
    "0",
    "260",
]
AMOUNTS += [
    "",
    "n/a",
    "12,50",
    "€12.50",
    "12d",
    "1e2",
    ".5",
    "5.",
    "\t5",
    "5\n",
    "١٢",
    "NaN",
]
AMOUNTS += [
    "99999999.995",
    "1" + "0" * 40,
    "0" * 45 + "7.25",
    "1.004999999999999999999999",
]
BASKETS = [
    "1",
    "1,2",
    " 2 , 2,02",
    "3, 4, 5",
    "1,2,3",
    "",
    ",",
    "1,",
    "x, 1",
    "99, 98",
    "99, 3",
]
BASKETS += ["1;2", "-1", "1.0, 6", "1 2", "7\n", "0" * 18 + "1", "0" * 17 + "1"]
BASKETS += [", ".join("123456" * 9)]
PRICES = [
    "$1.50",
    "€ 0.50",
    "£2.005",
    "100",
    "1,5",
    "free",
    "",
    "$-3",
    "1$0",
    "$123456789",
]
BIRTH_DATES = [
    "Mar 7, 1991",
    "MAR 07, 1991",
    " dec 31, 1999 ",
    "Feb 30, 2000",
    "March 7, 1991",
]
BIRTH_DATES += ["1991-03-07", "Mar 7, 91", "Jan 1, 0000", "Feb 29, 1900", ""]
EXPIRY_DATES = [
    "01/01/69",
    "1/1/70",
    "2/29/96",
    "02/30/24",
    " 12/31/00 ",
    "13/01/24",
    "1/1/2024",
    "",
]
TIMESTAMPS = [
    datetime(2015, 4, 29),
    datetime(2018, 7, 20, 23, 59, 59),
    datetime(2018, 7, 21),
]
TIMESTAMPS += [
    datetime(2023, 12, 31, 23),
    datetime(2024, 3, 13, 3),
    datetime(2024, 10, 2, 12),
]
DECIMAL_AMOUNTS = [
    Decimal(text)
    for text in "0 -5.01 1 1.01 1.5 259.99 260 260.01 350 400 400.01".split()
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def sample_or_null(values):
        return None if rng.random() < 0.1 else rng.choice(values)

    def generate_rows(count: int, **value_pools) -> list[dict]:
        return [
            {name: sample_or_null(values) for name, values in value_pools.items()}
            for _ in range(count)
        ]

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 5)

    def with_columns(rows: list[dict], **columns) -> list[dict]:
        return [
            row | dict(zip(columns, values))
            for row, *values in zip(rows, *columns.values())
        ]

    company_ids = [f"m-{number}" for number in range(24)]
    card_ids = [f"c-{number}" for number in range(30)]
    transaction_pools = {
        "card_id": [*card_ids[:25], "C-1", "c-1 ", "", "c-unknown"],
        "business_id": [*company_ids[:18], "M-1", "m-1 ", "", "m-unknown"],
        "user_id": [*range(50), *[1] * 25],
        "declined": [0, 0, 0, 1, 1, 1, 2],
        "product_ids": BASKETS,
    }
    company_pools = {
        "company_name": ["Zelquorin Ltd", "zelquorin ltd", *TEXTS[:6]],
        "phone": ["", "1"],
        "email": TEXTS,
        "country": ["Germany", "Germany", "germany", "Germany ", "Spain", ""],
        "website": TEXTS,
    }
    user_pools = {
        "id": range(-1, 60),
        **dict.fromkeys(["name", "surname", "country", "city", "address"], TEXTS),
        "phone": [
            "",
            "none",
            *(f"+9{separator}{number}" for number in range(40) for separator in " -"),
        ],
        "email": [
            "",
            " ",
            "é@x",
            "É@x",
            "91",
            *(f" {prefix}{n}@x" for n in range(40) for prefix in "aA"),
        ],
        "birth_date": BIRTH_DATES,
        "postal_code": ["00123", "123"],
    }
    ledger_pools = {
        **transaction_pools,
        "timestamp": TIMESTAMPS,
        "amount": DECIMAL_AMOUNTS,
        "lat": [829.999],
        "longitude": [0.5],
    }
    card_pools = {"iban": ["XA1", "XA2", "X" * 35], "pan": ["0000 1"], "pin": ["0042"]}
    ledger_ids = [
        f"{prefix}{number}" for number in range(120) for prefix in "t～\U0001f600"
    ]
    change_ids = rng.sample(range(1000), 150)

    return {
        "transactions_raw": with_duplicates(
            generate_rows(
                500,
                id=[*map(str, range(700)), *[TRANSACTION_ID] * 15, "", "é", "x" * 41],
                timestamp=TIMES,
                amount=AMOUNTS[:10] * 3 + AMOUNTS,
                lat=AMOUNTS,
                longitude=AMOUNTS,
                **transaction_pools,
            )
        ),
        "companies_raw": with_duplicates(
            generate_rows(30, id=[*company_ids, ""], **company_pools)
        ),
        "american_users_raw": with_duplicates(generate_rows(35, **user_pools)),
        "european_users_raw": with_duplicates(generate_rows(35, **user_pools)),
        "credit_cards_raw": with_duplicates(
            generate_rows(
                40,
                id=[*card_ids, ""],
                user_id=range(60),
                cvv=["007", " "],
                track1=TEXTS,
                track2=TEXTS,
                expiring_date=EXPIRY_DATES,
                **card_pools,
            )
        ),
        "products_raw": with_duplicates(
            generate_rows(
                16,
                id=range(1, 10),
                product_name=TEXTS,
                price=PRICES,
                colour=["", "#fff"],
                weight=[Decimal("1.5")],
                warehouse_id=[
                    "WH-4",
                    "WH--4",
                    "WH-",
                    "WH-7/B2",
                    "wh 007",
                    "9" * 19,
                    "٤",
                ],
            )
        ),
        "ledger_transactions": with_columns(
            generate_rows(360, **ledger_pools), id=ledger_ids
        ),
        "ledger_companies": with_columns(
            generate_rows(24, **company_pools), id=company_ids
        ),
        "ledger_cards": [
            {"id": card_id, "cvv": "007", "expiring_date": "01/01/30"}
            | {name: rng.choice(values) for name, values in card_pools.items()}
            for card_id in card_ids
        ],
        "transaction_changes": with_columns(
            generate_rows(
                150,
                id=[*ledger_ids[:40], *(f"new{n}" for n in range(80))],
                **ledger_pools,
            ),
            change_id=change_ids,
            batch_id=[change_id % 90 for change_id in change_ids],
            change_type=rng.choices(
                ["insert", "insert", "update", "delete", "DELETE"], k=150
            ),
        ),
        "iban_corrections": with_columns(
            generate_rows(
                60,
                card_id=transaction_pools["card_id"],
                iban=["", "XB1", "XB2", "\U0001f600" * 34, "X" * 35],
                requested_at=TIMESTAMPS[-2:],
            ),
            correction_id=change_ids,
        ),
    }
