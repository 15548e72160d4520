"""Synthetic input rows for the tests."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from playtally.dates import start_of_day
from tests.support import parse_time

# Hand-written rows around 2024-02-29, each chosen to distinguish one report rule from similar rules.
LEAP_DAY_LOGS = {
    "signup_log": [
        (parse_time("02-28 23:59:59"), "a"),
        (parse_time("02-29 00:00"), "a"),
        (parse_time("02-29 09:00"), "a"),
        (parse_time("02-29 10:00"), "b"),
        (parse_time("02-29 11:00"), None),
        (parse_time("02-29 23:59:59"), None),
        (parse_time("03-01 00:00"), "c"),
        (None, "d"),
    ],
    "daily_unique_login": [
        (parse_time("02-29 00:00"), 1),
        (parse_time("02-29 00:00"), 1),
        (parse_time("02-29 00:00"), 2),
        (parse_time("02-29 00:00"), None),
        (parse_time("02-29 12:00"), 7),
        (parse_time("03-01 00:00"), 9),
    ],
    "purchase_cash_log": [
        (parse_time("02-29 01:00"), 1, 2_000_000_000),
        (parse_time("02-29 02:00"), 1, 2_000_000_000),
        (parse_time("02-29 03:00"), 2, None),
        (parse_time("03-01 00:00"), 3, 500),
    ],
    "ccu_log": [
        (parse_time("02-28 12:00"), 99),
        (parse_time("02-29 01:00"), 9),
        (parse_time("02-29 02:00"), 2),
        (parse_time("02-29 03:00"), 9),
        (parse_time("02-29 04:00"), None),
        (parse_time("03-01 00:00"), 9),
    ],
    "withdrawal_log": [
        (parse_time("02-29 10:00"), 1),
        (parse_time("02-29 11:00"), 0),
        (parse_time("02-29 12:00"), 2),
        (parse_time("02-29 13:00"), None),
        (parse_time("03-01 05:59:59"), 1),
        (parse_time("03-01 06:00"), 1),
    ],
    "logout_log": [
        (parse_time("02-29 02:00"), 600),
        (parse_time("02-29 03:00"), 420),
        (parse_time("02-29 04:00"), None),
        (parse_time("03-01 00:00"), 999),
    ],
    "login_log": [
        *[(parse_time(f"02-29 {hour:02}:00"),) for hour in range(1, 9)],
        (parse_time("03-01 00:00"),),
    ],
    "effective_signup": [
        (parse_time("02-29 00:00"),),
        (parse_time("02-29 12:00"),),
        (parse_time("03-01 00:00"),),
    ],
}

# Year, week and month boundaries, the leap day, a daylight-saving change, and gaps of over a month.
_DAYS = [
    date(2023, 12, 30),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 1, 2),
    date(2024, 2, 28),
]
_DAYS += [
    date(2024, 2, 29),
    date(2024, 3, 1),
    date(2024, 3, 9),
    date(2024, 3, 10),
    date(2024, 3, 11),
]
_DAYS += [date(2024, 3, 31), date(2024, 4, 1)]
_MINUTES = [0, 0, 15, 30, 60, 120, 150, 180, 360, 720, 1410, 1439]
_TIME_OFFSETS = [timedelta(0)] * 4 + [
    timedelta(microseconds=offset) for offset in (-1, 1, 500_000, 1_000_000)
]
_DEVICES = [
    None,
    "",
    " ",
    "0" * 32,
    "ab",
    "AB",
    "ab ",
    "é",
    "é",
    "\U0001f3ae",
    "x" * 3000,
    "x" * 3000 + "y",
]
_SESSION_LENGTHS = [
    None,
    -5,
    0,
    1,
    60,
    900,
    1800,
    3600,
    9000,
    86_400,
    604_800,
    604_801,
    1_700_000_000,
]
_PRICES = [None, -700, -100, 0, 100, 100, 700, 2_000_000_000]


def generate_edge_case_rows(seed: int, size: int = 300) -> dict[str, list[tuple]]:
    """Generate rows for all tables from small value pools, so ties, duplicates and boundary cases are common."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_time() -> datetime | None:
        if rng.random() < 0.05:
            return None
        return (
            start_of_day(choice(_DAYS))
            + timedelta(minutes=choice(_MINUTES))
            + choice(_TIME_OFFSETS)
        )

    def random_account() -> int | None:
        hot_id = 7
        regular_id = rng.randrange(10, 40)
        rare_id = rng.randrange(100, 10**6)
        return choice([None, -1, 0, 2**40, rare_id, *[hot_id, regular_id] * 4])

    def random_device() -> str | None:
        return (
            choice(_DEVICES) if rng.random() < 0.3 else f"device-{rng.randrange(size)}"
        )

    def generate_log(*generators, num_rows: int = size) -> list[tuple]:
        rows = [
            tuple(generate() for generate in (*generators, random_time))
            for _ in range(num_rows)
        ]
        duplicates = rng.choices(rows, k=num_rows // 10)
        return rows + duplicates + [(*row[:-1], random_time()) for row in duplicates]

    def one_of(*values):
        return lambda: choice(values)

    def generate_stat(allow_null_keys: bool) -> tuple:
        maybe_null = [None] if allow_null_keys else []
        stat_values = (
            choice([None, 0, 3]),
            choice([None, 0, 2**40]),
            choice([None, "0", "0.00", "～", "\U0001f3ae"]),
            random_time(),
        )
        return (
            choice([*_DAYS[3:7], *maybe_null]),
            choice([1, 5, 5, 8, 13, 17]),
            *stat_values,
            choice([-1, -1, 3, *maybe_null]),
        )

    def generate_batch(batch_id: int) -> list[tuple]:
        allow_null_keys = rng.random() < 0.3
        stores = [-1, 2, None] if allow_null_keys else [-1, 2]
        return [
            (batch_id, row_no, *generate_stat(allow_null_keys), choice(stores))
            for row_no in range(rng.randint(1, 8))
        ]

    random_refresh_time = one_of(parse_time("03-02 06:00"), parse_time("03-03 06:00"))
    full_day_stats = [
        (
            date(2024, 1, 20),
            code,
            0,
            None,
            None,
            None,
            None if code == 5 else -1,
            -1,
            random_refresh_time(),
        )
        for code in range(1, 17)
    ]
    batch_ids = rng.sample(range(2**33, 2**33 + size), size // 8)
    return {
        "signup_log": generate_log(
            random_time,
            random_device,
            random_account,
            one_of(None, -1, 0, 1, 2),
            one_of(None, -2, 1, 2),
            num_rows=size // 3,
        ),
        "effective_signup": generate_log(
            random_time, random_account, num_rows=size // 3
        ),
        "login_log": generate_log(random_time, random_account, random_device),
        "logout_log": generate_log(
            random_time, one_of(*_SESSION_LENGTHS), random_account
        ),
        "daily_unique_login": generate_log(
            lambda: (
                start_of_day(choice(_DAYS[1:-1]))
                if rng.random() < 0.7
                else random_time()
            ),
            random_account,
        ),
        "purchase_cash_log": generate_log(
            random_time, random_account, one_of(*_PRICES), random_device
        ),
        "withdrawal_log": generate_log(
            random_time, one_of(None, 0, 0, 1, 1, 1, 2), random_account
        ),
        "ccu_log": generate_log(
            random_time, one_of(None, -7, -1, 0, 3, 10, 10, 2**31 - 1)
        ),
        "game_stat": full_day_stats
        + [
            (
                *generate_stat(allow_null_keys=True),
                choice([-1, -1, 2]),
                random_refresh_time(),
            )
            for _ in range(size // 2)
        ],
        "staged_stat": [
            row for batch_id in batch_ids for row in generate_batch(batch_id)
        ],
        "excluded_account": [(7,), (7,), (None,), (12,), (2**40,), (999_999_999,)],
    }
