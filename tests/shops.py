"""Small shop datasets for tests. All users, notes and malformed log lines are synthetic."""

from __future__ import annotations

import csv
import math
import random
from dataclasses import fields
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from aislerank.sources.csv_files import InputPaths
from aislerank.sources.schemas import SCHEMAS
from tests.support import to_arrow_table

Tables = dict[str, list[tuple]]
BIG_ID = 2**53 + 1


def march(day: int) -> date:
    return date(2023, 3, day)


def make_clean_shop() -> Tables:
    """Build a dataset small enough to verify by hand, with a target user in each tier."""
    users = [
        (1, "20-24", "F"),
        (2, "25-29", "F"),
        (3, "30-34", "M"),
        (4, "65-69", "M"),
        (5, "25-29", "F"),
        (6, "70-", "M"),
        (7, None, "unknown"),
    ]
    return {
        "user_profiles": users,
        "target_users": [(*user, None) for user in users if user[0] not in (2, 4)],
        "products": [
            (10, "A", 50.0),
            (11, "A", 150.0),
            (12, "B", 200.0),
            (13, "B", 200.0),
            (14, "B", 200.0),
            (15, None, 80.0),
        ],
        "click_log": [
            (1, 1, 10, 2, march(1)),
            (2, 1, 10, 3, march(2)),
            (3, 1, 10, 1, march(5)),
            (4, 1, 10, 4, march(9)),
            (5, 2, 10, 5, march(2)),
            (6, 2, 11, 1, march(4)),
            (7, 3, 12, 2, march(6)),
            (8, 3, 11, 100, march(1)),
            (9, 4, 13, 7, march(3)),
        ],
        "purchase_log": [
            (1, 1, 10, 1, march(3)),
            (2, 1, 10, 2, march(5)),
            (3, 2, 10, 4, march(3)),
            (4, 2, 11, 1, march(2)),
            (5, 3, 12, 3, march(7)),
            (6, 3, 12, 10, march(8)),
        ],
    }


def make_dirty_shop(seed: int = 7) -> Tables:
    """Build a skewed dataset with nulls, duplicates and invalid values.

    One user and one product each account for about a third of the events.
    """
    rng = random.Random(seed)
    users = [*range(1, 40), BIG_ID, BIG_ID + 1, -5]
    products = [*range(100, 150), 2**40]
    ages = [
        "-14",
        "20-24",
        "25-29",
        "35-39",
        "70-",
        "unknown",
        "25~29",
        " 20-24",
        "",
        None,
    ]
    genders = [
        "F",
        "F",
        "F",
        "M",
        "M",
        "f",
        "it's",
        "\uff26",
        "\U0001f600",
        "unknown",
        "",
        None,
    ]
    notes = [None, "", 'a, "b"', "c\\", " d ", "#e\nf", "\uc120\ubb3c \U0001f381"]
    categories = ["a", "a", "A", "a ", "\xe9", "e\u0301", 'b, 12"', "", None]
    prices = [5.0, 7.5, 20.0, 20.0, 120.0, 0.0, -1.0, math.nan, math.inf, None]

    def make_event(limit: int) -> tuple:
        user = rng.choice([0, rng.choice(users), rng.choice([*users, None, None])])
        product = rng.choice(
            [100, rng.choice(products[:12]), rng.choice([*products, None])]
        )
        measure = rng.choice(
            [1, 1, 1, 2, 3, 5, 0, -1, -2, limit - 1, limit, 2**31, None]
        )
        return user, product, measure, rng.choice([*map(march, range(19, 31)), None])

    def make_log(count: int, limit: int) -> list[tuple]:
        return [
            (seq, *make_event(limit)) for seq in rng.sample(range(10 * count), count)
        ]

    def make_profiles(user_ids: list) -> list[tuple]:
        return [(user, rng.choice(ages), rng.choice(genders)) for user in user_ids]

    def make_weights() -> tuple:
        return rng.randint(-4, 4) / 8, [rng.randint(-1, 1) / 4 for _ in range(3)]

    def make_log_lines(file_name: str, log_kind: str, limit: int) -> list[tuple]:
        lines = [
            ",".join("" if v is None else str(v) for v in make_event(limit))
            for _ in range(150)
        ]
        malformed_lines = [
            "",
            "1;2;3;4",
            "1,2,3",
            '"0","101","1","2023-03-19"',
            "1,2,3,2023-02-30",
        ]
        file_lines = ["user_id,product_id,measure,dt", *lines, *malformed_lines]
        return [
            (file_name, line_number, log_kind, line)
            for line_number, line in enumerate(file_lines, start=1)
        ]

    profiles = make_profiles([0, 0, None, *users[5:], *users[-4:]])
    targets = [
        (*row, rng.choice(notes))
        for row in make_profiles([0, None, *users, *range(35, 70)])
    ]
    catalogue = [
        (product, rng.choice(categories), rng.choice(prices))
        for product in [None, *products[2:], *products[2:12]]
    ]
    redelivered_lines = make_log_lines("click_b.csv", "click", 100)
    return {
        "click_log": make_log(700, 100),
        "purchase_log": make_log(300, 10),
        "user_profiles": profiles + profiles[:8],
        "target_users": [*targets, *targets[:6], (90, "45-49", "X", None)],
        "products": [
            *catalogue,
            *catalogue[:5],
            (100, "free", 0.0),
            (149, "unpriced", None),
        ],
        "log_lines": redelivered_lines
        + make_log_lines("click_a.csv", "click", 100)
        + make_log_lines("purchase_a.csv", "purchase", 10)
        + redelivered_lines,
        "model_tiers": [
            ("user", 3.0, 3),
            ("cohort_purchase", 2.5, 3),
            ("cohort_click", 2.0, 3),
        ],
        "user_factors": [(user, *make_weights()) for user in [0, 99, *users[::2]]],
        "cohort_factors": [
            (tier, band, label, *make_weights())
            for tier, labels in (("cohort_purchase", "F"), ("cohort_click", "F3"))
            for band in ("-19", "20-29", "50-59", "109")
            for label in labels
        ],
        "product_factors": [
            (product, tier, *make_weights())
            for tier, tier_products in (
                ("user", [*products[:9], *products[30:]]),
                ("cohort_purchase", products[:6]),
                ("cohort_click", products[:2]),
            )
            for product in tier_products
        ],
    }


def write_parquet(folder: Path, tables: Tables) -> str:
    """Write every table in `SCHEMAS` as Parquet. Tables missing from `tables` are written empty."""
    for name, columns in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), columns), folder / f"{name}.parquet"
        )
    return str(folder)


def write_csv_inputs(folder: Path, tables: Tables) -> InputPaths:
    """Write the five input tables as CSV, using Python's `csv` module rather than aislerank's writer."""
    paths = {
        field.name: str(folder / f"{field.name}.csv") for field in fields(InputPaths)
    }
    for name, path in paths.items():
        with open(path, "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator="\n").writerows(
                [SCHEMAS[name], *tables.get(name, [])]
            )
    return InputPaths(**paths)
