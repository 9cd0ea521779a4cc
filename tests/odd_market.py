"""Small market dataset of edge cases for tests. All data, including malformed text, is synthetic."""

import json
import math
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

from closebell import schemas
from tests.builders import (
    NAN,
    PLAIN_BARS,
    PLAIN_LISTINGS,
    response,
    get_weekdays,
    write_parquet,
)

TABLE_SCHEMAS = (
    PLAIN_BARS,
    PLAIN_LISTINGS,
    schemas.PRICE_FEED,
    schemas.PRICE_PANELS,
    schemas.PROFILE_RESPONSES,
    schemas.PRIMARY_DIRECTORY,
    schemas.OTHER_DIRECTORY,
    schemas.REPAIR_LIST,
    schemas.SCREEN_SETTINGS,
)

# The last two sort differently by code point than by UTF-16 code unit.
LOOKALIKE_TICKERS = ["TWIN", "TWIN ", "twin", "TW,IN", "TW'\"\\", "Ａ", "\U0001d400"]
REGULAR_TICKERS = [f"T{index:02d}" for index in range(40)]
EDGE_CASE_TICKERS = ["NA", "", "FLAT", "BLANK", "ANCIENT", "AHEAD", "HUGE"]
TICKERS = [*LOOKALIKE_TICKERS, *REGULAR_TICKERS, *EDGE_CASE_TICKERS]
DAYS = get_weekdays(290)


def write(data_dir: Path, tables: Mapping[str, Sequence]) -> str:
    """Write each table to `data_dir` as Parquet. Omitted tables are written empty."""
    for schema in TABLE_SCHEMAS:
        write_parquet(
            data_dir / f"{schema.name}.parquet", schema, tables.get(schema.name, [])
        )
    return str(data_dir)


def make_tables(seed: int = 7) -> dict[str, list]:
    """Generate the rows of every table in random order, keyed by table name."""
    rng = Random(seed)
    prices = _generate_prices(rng)
    tables = {
        "daily_bars": _generate_stored_bars(rng, prices),
        "listings": _generate_listings(rng),
        "price_feed": _generate_feed(rng, prices),
        "price_panels": _generate_panels(rng),
        "profile_responses": _generate_responses(rng),
        "primary_directory": _add_line_numbers(_generate_primary_lines(rng)),
        "other_directory": _add_line_numbers(_generate_other_lines(rng)),
        "repair_list": _add_line_numbers(
            ["T01", " T02 ", "T01\r", "", " \t", "t03", "T04 T05", "T06\rT07", "NA"]
            + ["\x85TWIN ", "BLANK", "FLAT", "# T08", "UNKNOWN", *REGULAR_TICKERS[20:]]
        ),
        "screen_settings": _generate_settings(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_random_walk(rng: Random, log_returns: Sequence[float]) -> list[list]:
    close = rng.choice([1.5, 9, 30, 80])
    spread = rng.choice([0.02, 0.1, 0.1, 0.15])
    bars = []
    for log_return in log_returns:
        open_price = close
        close = close * math.exp(log_return)
        high = max(open_price, close) * (1 + rng.random() * spread)
        low = min(open_price, close) * (1 - rng.random() * spread)
        bars.append([open_price, high, low, close, rng.randrange(50_000, 4_000_000)])
    return bars


def _corrupt_values(rng: Random, ohlcv: list) -> None:
    field_index = rng.randrange(5)
    bad_values = (
        [None, -1, 0, 2**33] if field_index == 4 else [None, NAN, 0.0, -3.0, 900.0]
    )
    ohlcv[field_index] = rng.choice(bad_values)


def _generate_prices(rng: Random) -> dict[str, list[list]]:
    market_returns = [rng.gauss(0.003, 0.03) for _ in DAYS]
    prices = {}
    for ticker in TICKERS:
        noise_std = rng.choice([0.008, 0.015, 0.02, 0.05])
        prices[ticker] = _generate_random_walk(
            rng, [ret + rng.gauss(0, noise_std) for ret in market_returns]
        )
    for ticker in REGULAR_TICKERS[15:]:
        for index in (
            rng.randrange(len(DAYS)),
            -rng.randint(1, 25),
            -rng.randint(1, 2),
        ):
            _corrupt_values(rng, prices[ticker][index])
    for ohlcv in prices["T14"][-70:]:
        ohlcv[3] = None
    uptrend_closes = [
        10 * math.exp(0.01 * index + ret) for index, ret in enumerate(market_returns)
    ]
    for ticker in LOOKALIKE_TICKERS:
        prices[ticker] = [
            [close, close * 1.1, close * 0.9, close, 10**6] for close in uptrend_closes
        ]
    prices["FLAT"] = [[6.25, 7.0, 6.0, 6.25, 10**6] for _ in DAYS]
    prices["BLANK"] = [[1.0, NAN, None, NAN, None] for _ in DAYS]
    prices["HUGE"] = [[0.5, 0.5, 0.25, 0.5, 2**62] for _ in DAYS]
    return prices


def _generate_stored_bars(rng: Random, prices: Mapping[str, list]) -> list[tuple]:
    bars = [
        ("ANCIENT", date(1899, 12, 31), 5.0, 6.0, 4.0, 5.0, 10),
        ("AHEAD", date(2025, 6, 22), 5.0, 6.0, -1e-9, 5.0, 10),
        ("AHEAD", date(2025, 7, 1), 500.0, 600.0, 400.0, 500.0, 10**6),
    ]
    history_lengths = dict(
        zip(REGULAR_TICKERS, [0, 0, 1, 19, 20, 21, 62, 63, 126, 199, 200, 219, 220])
    )
    for ticker, history in prices.items():
        end = len(DAYS) - rng.choice([0, 0, 0, 1, 4, 30])
        start = end - history_lengths.get(ticker, end)
        gap_indices = (
            rng.sample(range(len(DAYS)), 9) if ticker in REGULAR_TICKERS[30:] else []
        )
        bars += [
            (ticker, DAYS[i], *history[i])
            for i in range(start, end)
            if i not in gap_indices
        ]
    return bars


def _generate_listings(rng: Random) -> list[tuple]:
    sectors = [
        None,
        None,
        "",
        " ",
        "N/A",
        "Error",
        "Error",
        "Energy",
        "energy",
        "Unknown",
        "All",
    ]
    industries = [
        None,
        "",
        "N/A",
        "Error",
        "Biotechnology",
        "Biotechnology ",
        *["Cafés, Bars"] * 9,
    ]
    return [
        (
            ticker,
            rng.choice(["NYSE", "NASDAQ", "AMEX"]),
            rng.choice(["Stock", "Stock", "Fund"]),
            rng.choice(sectors),
            rng.choice(industries),
        )
        for ticker in [*TICKERS, "NOBARS"]
        if ticker not in ("T09", "T33")
    ]


def _generate_feed(rng: Random, prices: Mapping[str, list]) -> list[tuple]:
    start = datetime(2025, 6, 25, 23, 59, 59, 999_999, tzinfo=UTC)
    rows_by_key = {}

    def upsert_row(
        download_id: int, ticker: str | None, day: str | None, ohlcv: Sequence
    ) -> None:
        fetched_at = start + timedelta(
            hours=download_id * 3, minutes=rng.choice([0, 0, 0, 50])
        )
        rows_by_key[download_id, ticker, day] = (
            download_id * 2**56,
            fetched_at,
            ticker,
            day,
            *ohlcv,
        )

    for ticker, history in prices.items():
        for start_index, end_index in ((0, 200), (150, 280), (270, 290), (285, 290)):
            download_id = start_index // 10 - rng.randint(0, 40)
            for index in range(start_index, end_index):
                ohlcv = list(history[index])
                if rng.random() < 0.002:
                    _corrupt_values(rng, ohlcv)
                upsert_row(download_id, ticker, str(DAYS[index]), ohlcv)
    for day, (*ohlc, volume) in zip(DAYS, prices["T13"]):
        upsert_row(45, "T13", str(day), [*(price / 3 for price in ohlc), volume * 3])
    for download_id in range(-40, 60):
        close = rng.choice([1.0, 1.0, 2.0, 0.0, -0.0, None, NAN])
        upsert_row(
            download_id,
            "T00",
            "2025-06-26",
            [rng.choice([1.0, 1.0, NAN]), 2.0, 1.0, close, 5],
        )
    days = [
        None,
        "",
        "2025-02-30",
        "20250102",
        "2025-1-2",
        "2025-01-02 00:00:00",
        "2025-01-02\n",
    ]
    days += [
        " 2025-01-02",
        "2025-01-2 ",
        "0000-01-01",
        "٢٠٢٥-01-02",
        "2025-06-30",
        "2025-06-29",
    ]
    days += ["2025-06-28", "2023-06-29", "2023-06-30", "1500-03-01", "9999-12-31"]
    for day in days:
        for ticker in ("T01", "T20", "NOBARS", None, " T01"):
            open_price = rng.choice([3.0, 3.0, 3.0, None])
            upsert_row(
                rng.randint(-40, 59), ticker, day, [open_price, 4.0, 2.0, 3.0, 7]
            )
    unique_rows = list(rows_by_key.values())
    return (
        unique_rows
        + rng.sample(unique_rows, 300)
        + [unique_rows[0]] * (len(unique_rows) // 2)
    )


def _generate_panels(rng: Random) -> list[tuple]:
    def generate_array(choices: Sequence, base_length: int) -> list | None:
        length = rng.choice(
            [
                base_length,
                base_length,
                base_length,
                base_length - 2,
                base_length + 1,
                None,
            ]
        )
        return None if length is None else rng.choices(choices, k=max(length, 0))

    volumes = [None, NAN, 1.9, -1.9, 2.0**40, 2.0**63, -(2.0**63), 1e30, math.inf]
    rows = []
    for panel_id in range(-3, 9):
        for day in [
            date(2023, 6, 29),
            date(2023, 6, 30),
            *DAYS[-4:],
            date(2025, 6, 30),
        ]:
            tickers = generate_array(
                [None, "NOBARS", "T00", "T01", *rng.sample(TICKERS, 8)], 12
            )
            prices = [
                generate_array([None, NAN, 0.0, 1.5, 2.5, 3.5, 4.5], 12)
                for _ in range(4)
            ]
            rows.append((panel_id, day, tickers, *prices, generate_array(volumes, 12)))
    return [*rows, *rows[:9], (9, DAYS[-1], [], [1.0], [1.0], [1.0], [1.0], [1.0])]


def _generate_responses(rng: Random) -> list[tuple]:
    profiles = [
        {},
        {"sector": None, "industry": "Tools"},
        {"sector": "", "industry": None},
        {
            "sector": "Health",
            "industry": "Biotechnology",
            "summary": "pills and vaccines",
        },
        {"sector": ' Cafés\n"\U0001f375"', "summary": "tea and cake"},
        {
            "Sector": "Wrong",
            "holdings": [{"sector": "Nested"}],
            "industry": "null",
            "summary": "",
        },
    ]
    malformed = [
        None,
        "",
        "[]",
        "null",
        '"text"',
        "<html>",
        '{"sector": "Cut',
        '{"sector": "A"} x',
    ]
    malformed += [
        '{"sector": "A"}{}',
        '{"sector": "A"},{}',
        '{"sector": "A"}]',
        "{'sector': 'A'}",
    ]
    payloads = [
        *map(json.dumps, profiles * 5),
        f" \n{json.dumps(profiles[3])}\t",
        *malformed,
    ]
    rows = [
        response(
            index - 50,
            rng.choice([*TICKERS, *["T00"] * 25, "t01"]),
            rng.choice(payloads),
            rng.choice([*[None] * 10, "", "timed out"]),
        )
        for index in range(220)
    ]
    weights = [0.25, 1, 2e-3, 0, -1.0, "1", None, [1]]
    for index, ticker in enumerate(TICKERS[::2]):
        sectors = rng.choices(["Energy", "energy", "Café", "", None, 1], k=12)
        holdings = [
            {"sector": sector, "weight": rng.choice(weights)} for sector in sectors
        ]
        rows.append(
            response(
                -99 - index, ticker, json.dumps({"holdings": [*holdings, None, 1]})
            )
        )
    return rows + rows[:30]


def _generate_primary_lines(rng: Random) -> list[str]:
    lines = [
        "Symbol|Security Name|Tier|Test Issue|Status|Lot Size|ETF",
        "",
        " ",
        "|",
        "SHORT|Name",
    ]
    lines += [
        "A.B|x|1|N|N|100|N",
        "A$B|x|1|N|N|100|N",
        "ACT Symbol",
        "LONG|x|1|N|N|100|Y|more",
    ]
    for ticker in rng.choices(TICKERS, k=45):
        etf_flag = rng.choice(["Y", "N", "y", "", " Y", "Y\r"])
        lines.append(f'{ticker}|"Quoted, Inc.|1|N|N|100|{etf_flag}')
    return [*lines, "File Creation Time: 0627202521.30||||||", lines[0]]


def _generate_other_lines(rng: Random) -> list[str]:
    lines = [
        "ACT Symbol|Security Name|Exchange|Tape Symbol|ETF|Lot Size|Test Issue",
        "CUT|Name",
    ]
    lines += [
        "BARE|Name|N",
        "B.C|x|Z|B.C|N|100|N",
        "B.D|x|N|B.D|N|100|N",
        "|x|N|x|N|100|N",
    ]
    for ticker in rng.choices(TICKERS, k=90):
        exchange = rng.choice(["N", "A", "P", "Z", "n", "", "N "])
        lines.append(f"{ticker}|Näme|{exchange}|x|{rng.choice('YN')}|100|N")
    return [*lines, "File Creation Time: 0627202521:30|||||"]


def _add_line_numbers(lines: Sequence[str]) -> list[tuple]:
    return [(3 * index - 10, line) for index, line in enumerate(lines)]


def _generate_settings() -> list[tuple]:
    return [
        (1, 1, 5e6, 7.0, 2.0, 0.5, 0.6, 0.6, True, [], ["Biotechnology"]),
        (
            2,
            20,
            0.0,
            0.0,
            0.0,
            0.0,
            1.0,
            0.35,
            False,
            [None, "Energy", "Energy", ""],
            [None],
        ),
        (3, 3, -math.inf, -1e9, -5.0, 1.0, 1.0, 1.0, False, [], []),
        (4, 250, 1e5, 3.0, 1.0, 0.7, 0.55, 0.9, True, ["N/A"], ["Error"]),
        (5, 2**40, 0.0, 0.0, 0.0, 0.5, 0.5, 0.5, False, [], []),
        (6, 2**31 - 1, 0.0, 0.0, 0.0, 0.5, 0.5, 0.5, False, [], []),
        (7, 0, 0.0, 0.0, 0.0, 0.5, 0.5, 0.5, False, [], []),
        (8, 1, NAN, 0.0, 0.0, 0.5, 0.5, 0.5, False, [], []),
        (9, 1, 0.0, 0.0, 0.0, 0.5, NAN, 0.5, False, [], []),
        (10, 1, 0.0, 0.0, 0.0, 0.5, 0.5, 1.5, False, [], []),
        (11, 1, 0.0, 0.0, 0.0, -0.1, 0.5, 0.5, False, [], []),
    ]
