"""Generate small versions of all twelve tables with a high density of edge cases.

All data, including the corrupted text, is synthetic. It covers orphaned foreign keys, nulls,
ties, rounding midpoints, offsetting positions, cyclic fund holdings, negative and 64-bit IDs,
timestamps in a daylight-saving gap, and strings that are empty, padded or full of delimiters.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

LAST_DAY = date(2026, 1, 31)
OLD_DAYS = [date(1999, 1, 1), date(2023, 12, 31), date(2024, 1, 1), date(2025, 11, 3)]
DAYS = [
    *OLD_DAYS,
    date(2025, 11, 4),
    *(LAST_DAY - timedelta(days=n) for n in range(49, -1, -1)),
]

CLIENT_IDS = [-4, 0, *range(1, 13), 2**62]
FUND_IDS = [-7, 0, *range(1, 15), 2**40, 2**62]
INSTRUMENT_IDS = [-2, 0, *range(1, 17), 2**53 + 1, 2**53 + 2]
UNKNOWN_ID = 999

EDGE_CASE_STRINGS = [
    "Plain",
    "",
    " padded ",
    'comma, "quotes" and \\ backslash\\',
    "two\nlines",
    "windows\r\nline\rends\r",
    "\ttab\t",
    "Łęg Вельмор 霧 😀",
    "#hash",
    "null",
    '"',
]
CURRENCIES = ["USD", "USD", "USD", "EUR", "EUR", "CHF", "GBp", "PLN", "ISK", "XAA", ""]
FLAGS = [1, 1, 1, 1, 0, 2, None]
TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 11, 2, 1, 30, 0, 1),
    datetime(2026, 1, 27, 23, 59, 59, 500000),
    datetime(2026, 1, 28),
    datetime(2026, 1, 28, 0, 0, 5),
    datetime(2026, 2, 1, 6, 0, 0, 250000),
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    prices = _make_prices(rng)
    positions = _make_positions(rng)
    return {
        "fund_clients": _make_clients(rng),
        "funds": _make_funds(rng),
        "instruments": _make_instruments(rng),
        "client_fund_subscriptions": _with_ids(
            rng, "subscription_id", _make_subscriptions(rng)
        ),
        "positions": _with_ids(rng, "position_id", positions),
        "prices": _with_ids(rng, "price_id", prices),
        "fx_rates": _with_ids(rng, "fx_rate_id", _make_fx_rates(rng)),
        "benchmark_values": _with_ids(rng, "benchmark_id", _levels(rng)),
        "report_runs": _with_ids(rng, "run_id", _make_report_runs(rng)),
        "subscription_rules": _with_ids(rng, "rule_id", _make_subscription_rules(rng)),
        "holdings": _with_ids(rng, "holding_id", _make_holdings(rng, positions)),
        "price_feed": _make_price_feed(rng, prices),
    }


def _with_ids(rng: Random, id_column: str, rows: list[dict]) -> list[dict]:
    rows = rng.sample(rows, len(rows))
    id_offsets = [-(2**40), 0, 0, 0, 2**33, 2**62]
    return [row | {id_column: rng.choice(id_offsets) + i} for i, row in enumerate(rows)]


def _make_code(rng: Random, prefix: str, ids: list[int]) -> str | None:
    code = f"{prefix}{rng.choice(ids)}"
    invalid_codes = [
        None,
        "",
        " ",
        f"{code} ",
        code.lower(),
        "€" * 7,
        "X" * 20,
        "X" * 21,
    ]
    return code if rng.random() < 0.85 else rng.choice(invalid_codes)


def _make_clients(rng: Random) -> list[dict]:
    timezones = [
        "Europe/Zurich",
        "Asia/Kolkata",
        "UTC",
        "EST",
        "utc",
        "+01:00",
        "PST",
        "",
        None,
    ]
    templates = [
        "STANDARD",
        "DETAILED",
        "COMPACT",
        " compact ",
        "detaıled",
        "\tCOMPACT",
        "",
        None,
    ]
    return [
        {
            "client_id": client_id,
            "client_code": f"C{client_id}",
            "client_name": rng.choice(EDGE_CASE_STRINGS),
            "email": rng.choice(["desk@example.com", "", "nobody"]),
            "timezone": timezones[i % len(timezones)],
            "preferred_currency": rng.choice([*CURRENCIES, "usd", None]),
            "report_template": templates[i % len(templates)],
            "is_active": rng.choice(FLAGS),
            "created_at": rng.choice([*TIMESTAMPS, None]),
        }
        for i, client_id in enumerate(CLIENT_IDS)
    ]


def _make_funds(rng: Random) -> list[dict]:
    return [
        {
            "fund_id": fund_id,
            "fund_code": f"F{fund_id}",
            "fund_name": rng.choice(EDGE_CASE_STRINGS),
            "isin": rng.choice([f"U{rng.randrange(8)}"] * 5 + ["", None]),
            "base_currency": rng.choice([*CURRENCIES, "usd", None]),
            "fund_type": rng.choice(["EQUITY", "EQUITY", "BOND", "equity", None, None]),
            "benchmark_code": rng.choice(
                ["A_SHARES", "B_CREDIT", "FLAT_DEPOSIT", "none", None]
            ),
            "is_active": rng.choice(FLAGS),
        }
        for fund_id in FUND_IDS
    ]


def _make_instruments(rng: Random) -> list[dict]:
    asset_classes = [
        "EQUITY",
        "BOND",
        "CASH",
        "ETF",
        None,
        "EQUITY",
        "cash",
        "BOND",
        None,
        "BOND ",
    ]
    return [
        {
            "instrument_id": instrument_id,
            "ticker": f"T{instrument_id}",
            "instrument_name": rng.choice(EDGE_CASE_STRINGS),
            "asset_class": asset_classes[i % len(asset_classes)],
            "currency": rng.choice([*CURRENCIES, None]),
            "exchange": rng.choice(["NORTH", None]),
            "isin": rng.choice([f"U{rng.randrange(9)}", f"U{i}", "", None, None]),
            "is_active": rng.choice(FLAGS),
        }
        for i, instrument_id in enumerate(INSTRUMENT_IDS)
    ]


def _make_subscriptions(rng: Random) -> list[dict]:
    return [
        {
            "client_id": client_id,
            "fund_id": fund_id,
            "subscribed_at": rng.choice([*TIMESTAMPS, None]),
            "unsubscribed_at": rng.choice([*TIMESTAMPS, *[None] * 9]),
            "is_active": rng.choice(FLAGS),
        }
        for client_id in [*CLIENT_IDS, UNKNOWN_ID]
        for fund_id in rng.sample([*FUND_IDS, UNKNOWN_ID], 6)
    ]


def _make_positions(rng: Random) -> list[dict]:
    quantities = [
        "0",
        "1",
        "1",
        "-1",
        "100",
        "100",
        "-100",
        "0.5",
        "0.000001",
        "123456789.123457",
    ]
    rows = []
    for fund_id in [*FUND_IDS[3:], UNKNOWN_ID]:
        days = [day for day in DAYS if rng.random() < 0.95]
        for instrument_id in rng.sample(
            [*INSTRUMENT_IDS, UNKNOWN_ID], rng.randint(1, 9)
        ):
            quantity = rng.choice(quantities)
            for day in days:
                quantity = quantity if rng.random() < 0.85 else rng.choice(quantities)
                if rng.random() < 0.95:
                    key = {
                        "fund_id": fund_id,
                        "instrument_id": instrument_id,
                        "position_date": day,
                    }
                    rows.append(key | {"quantity": quantity})
    # The first two funds duplicate the fourth fund's positions; the third has no positions.
    source_rows = [row for row in rows if row["fund_id"] == FUND_IDS[3]]
    return rows + [
        row | {"fund_id": clone_id} for clone_id in FUND_IDS[:2] for row in source_rows
    ]


def _make_prices(rng: Random) -> list[dict]:
    rows = []
    for i, instrument_id in enumerate([*INSTRUMENT_IDS[1:], UNKNOWN_ID]):
        currency = CURRENCIES[(i + 3) % len(CURRENCIES)]
        price = Decimal(rng.choice(["1", "1.005", "100", "99.999999", "0.000007"]))
        change_probability = rng.choice([0, 0.3, 1, 1])
        for day in DAYS:
            if rng.random() < change_probability:
                price = round(price * Decimal(rng.randint(960, 1040)) / 1000, 6)
            error_factor = rng.choice(["1"] * 60 + ["0", "-1", "10", "1.25"])
            if rng.random() < 0.93:
                rows.append(
                    {
                        "instrument_id": instrument_id,
                        "price_date": day,
                        "close_price": round(price * Decimal(error_factor), 6),
                        "currency": currency if rng.random() < 0.98 else "CHF",
                        "source": rng.choice(["ALPHA", "ALPHA", "", None]),
                    }
                )
    return rows


def _make_fx_rates(rng: Random) -> list[dict]:
    pairs = [
        "USD>USD",
        "EUR>USD",
        "CHF>USD",
        "USD>CHF",
        "CHF>EUR",
        "EUR>PLN",
        "PLN>CHF",
    ]
    pairs += ["DKK>PLN", "PLN>DKK", "ISK>DKK", "GBP>USD"]
    rates = ["1", "1.00499999", "1.005", "0.99999995", "1.085", "1.08", "0.8", "3"] * 3
    rates += ["0", "-2"]
    return [
        {
            "rate_date": day,
            "from_currency": pair[:3],
            "to_currency": pair[4:],
            "rate": rng.choice(rates),
        }
        for day in DAYS[1:]
        for pair in pairs
        if rng.random() < 0.9
    ]


def _levels(rng: Random) -> list[dict]:
    varying_levels = ["100", "100.5", "99.1234", "101", "102.25"] * 5 + ["0", "-3"]
    return [
        {"benchmark_code": code, "value_date": day, "index_value": rng.choice(levels)}
        for code, levels in [
            ("A_SHARES", varying_levels),
            ("B_CREDIT", varying_levels),
            ("FLAT_DEPOSIT", ["7"]),
        ]
        for day in DAYS
        if rng.random() < 0.95
    ]


def _make_report_runs(rng: Random) -> list[dict]:
    statuses = (
        ["COMPLETED"] * 6
        + ["FAILED"] * 3
        + ["PENDING", "RUNNING", "completed", "", None]
    )
    messages = [
        *EDGE_CASE_STRINGS,
        None,
        "\nsecond line",
        "Timeout 12 MS",
        " timeout 7 ms ",
        "É ٣ 4.5",
    ]
    rows = []
    for _ in range(500):
        day = date(2026, 1, rng.randint(26, 29))
        client_id = rng.choice([*CLIENT_IDS[:6], UNKNOWN_ID])
        fund_id = rng.choice([*FUND_IDS, UNKNOWN_ID])
        started_at = rng.choice(TIMESTAMPS)
        duration_seconds = rng.choice(
            [0, -1, 0.5, 0.5, 5, 5.5, 4000, 90_000, rng.random() * 9]
        )
        path = f"reports/{day}/client-{client_id}/fund-F{fund_id}.pdf"
        duplicate_path = rng.choice(rows)["file_path"] if rows else None
        rows.append(
            {
                "run_date": day,
                "client_id": client_id,
                "fund_id": fund_id,
                "status": rng.choice(statuses),
                "started_at": rng.choice([started_at] * 9 + [None]),
                "completed_at": rng.choice(
                    [started_at + timedelta(seconds=duration_seconds)] * 9 + [None]
                ),
                "file_path": rng.choice(
                    [path] * 5 + [duplicate_path, f"{path} ", "", None]
                ),
                "error_message": rng.choice(messages),
                "created_at": rng.choice([*TIMESTAMPS, None]),
            }
        )
    return rows


def _make_subscription_rules(rng: Random) -> list[dict]:
    fund_rules = [
        {
            "client_code": _make_code(rng, "C", CLIENT_IDS),
            "fund_code": _make_code(rng, "F", FUND_IDS),
        }
        for _ in range(120)
    ]
    return fund_rules + [
        {"client_code": code} for code in ("C1", "C1", "C2", "nobody", None)
    ]


def _make_holdings(rng: Random, positions: list[dict]) -> list[dict]:
    quantities = [
        None,
        "0",
        "1",
        "100",
        "1.0000005",
        "-1.0000005",
        "1.00000049",
        "99999999999999.9999995",
        "-100000000000000",
    ]
    matching_holdings = [
        {"fund_code": f"F{p['fund_id']}", "ticker": f"T{p['instrument_id']}"}
        | {"quantity": p["quantity"]}
        for p in positions
        if p["position_date"] == LAST_DAY and rng.random() < 0.8
    ]
    return matching_holdings + [
        {
            "fund_code": _make_code(rng, "F", FUND_IDS),
            "ticker": _make_code(rng, "T", INSTRUMENT_IDS),
            "quantity": rng.choice(quantities),
        }
        for _ in range(120)
    ]


def _make_price_feed(rng: Random, prices: list[dict]) -> list[dict]:
    edge_cases_by_column = {
        "ticker": [None, "", "t1", "T1 ", "X" * 21],
        "price_date": [
            *(
                None,
                "",
                "2026-02-30",
                "2026-2-1",
                "2026-02-01 ",
                "2026-02-01\n",
                "01.02.2026",
            ),
            *(
                "2026-02-01T00:00",
                "+2026-02-01",
                "0000-01-01",
                "２０２６-02-01",
                "2024-02-29",
            ),
            *("0001-01-01", "1582-10-10", "9999-12-31"),
        ],
        "close_price": [
            *(
                None,
                "",
                "n/a",
                "NaN",
                " 1",
                "1\n",
                "1,5",
                "1e3",
                "+1",
                ".5",
                "5.",
                "١",
                "-",
                "-0",
            ),
            *(
                "1.0000005",
                "-1.0000005",
                "1.00000049999999999999999999999999999999999999999",
            ),
            *(
                "999999999999.9999995",
                "9" * 60,
                "0" * 60 + "7",
                "2.5" + "0" * 60,
                "0",
                "120",
                "80",
            ),
        ],
        "currency": [None, "", "EURO", "€", "€€", "usd", "EUR"],
        "source": [None, "", "S" * 50, "S" * 51, "é" * 26],
    }
    # Start with two valid batches for new dates so that an atomic load commits some rows.
    # The third batch contains duplicate records for a new date.
    rows = [
        {
            "batch_id": batch_id,
            "ticker": f"T{instrument_id}",
            "price_date": f"2026-02-0{batch_id}",
        }
        | {"close_price": "1.5", "currency": "USD", "source": "ALPHA"}
        for batch_id in (1, 2, 3, 3)
        for instrument_id in INSTRUMENT_IDS[:5]
    ]
    recent_prices = [
        price for price in prices if price["price_date"] > date(2026, 1, 26)
    ]
    for _ in range(700):
        price = rng.choice(recent_prices if rng.random() < 0.95 else prices)
        row = {
            "batch_id": rng.randint(3, 8),
            "ticker": f"T{price['instrument_id']}",
            "price_date": str(
                price["price_date"] + timedelta(days=rng.choice([0, 0, 0, 1, 3]))
            ),
            "close_price": f"{price['close_price']:f}",
            "currency": price["currency"],
            "source": rng.choice(["ALPHA", "ALPHA", "BETA", "GAMMA", "alpha"]),
        }
        for column, values in edge_cases_by_column.items():
            if rng.random() < 0.02 * len(values) ** 0.8:
                row[column] = rng.choice(values)
        rows.append(row)
    rows = [row | {"published_at": rng.choice(TIMESTAMPS)} for row in rows]
    rows = _with_ids(rng, "feed_id", rows)
    return rows + rng.choices(rows, k=80)
