"""Small synthetic versions of all input tables, populated with edge-case rows."""

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

FIRST_DAY = dt.date(2023, 12, 23)
SALES_DAYS = 75
CALENDAR_DAYS = 88
LAST_DS = dt.date(2024, 3, 13)
WEEKLY_PATTERN = (10.0, 12.0, 11.0, 15.0, 22.0, 30.0, 6.0)

ATTRIBUTES = ("item_id", "dept_id", "cat_id", "store_id", "state_id")
ITEM_STORE_ATTRIBUTES = (
    ("TEA_1", "HOT_1", "HOT", "AV_1", "AV"),
    ("TEA_1", "HOT_1", "HOT", "AV_2", "AV"),
    ("TEA_1", "HOT_2", "HOT", "EL_1", "EL"),
    ("tea_1", "HOT_1", "HOT", "AV_1", "AV"),
    ("TEA_1 ", None, "HOT", "AV_1", None),
    ('PAN_12",boxed', "POT_1", None, "EL_1", "EL"),
    ("KIT_evaluation_2", "POT_1", "POT", "AV_2", "AV"),
    ("\U0001f375/50%\\", "POT_1", "POT", "EL_1", "EL"),
    ("Ｔ" + "x" * 320, "POT_2", "POT", "AV_1", "AV"),
)

# Synthetic upload lines, many deliberately corrupted, each paired with its expected verdict.
PRICE_LINES = (
    ("store_id,item_id,wm_yr_wk,sell_price", "header"),
    ('"store_id",item_id,"wm_yr_wk",sell_price', "header"),
    ("AV_1,TEA_1,202401,1.25", "ok"),
    ("AV_1,TEA_1,202401,1.25", "ok"),
    ("AV_1,TEA_1,0202401,7", "ok"),
    ("AV_2,TEA_1,202402,", "ok"),
    ('"EL_1","PAN_12"",boxed","209901",""', "ok"),
    ("AV_1, new item ,202403,0.5", "ok"),
    ('AV_1,"' + 'a""' * 20_000 + '",202403,2', "ok"),
    (None, "blank"),
    ("", "blank"),
    (" ", "malformed"),
    ("AV_1,TEA_1,202401", "malformed"),
    ("AV_1,TEA_1,202401,1,50", "malformed"),
    ('"AV_1","TEA', "malformed"),
    ('AV_1,"TEA"_1,202401,2', "malformed"),
    ('AV_1,TEA"1,202401,2', "malformed"),
    (",TEA_1,202401,2", "bad_key"),
    ('AV_1,"",202401,n/a', "bad_key"),
    ("AV_1,TEA_1,W7,2", "bad_key"),
    ("AV_1,TEA_1,٢٠,2", "bad_key"),
    ("AV_1,TEA_1," + "9" * 19 + ",2", "bad_key"),
    ("AV_1,TEA_1,202401,-2", "bad_price"),
    ("AV_1,TEA_1,202401,NaN", "bad_price"),
    ("AV_1,TEA_1,202401,2.", "bad_price"),
    ("AV_1,TEA_1,202401,2 ", "bad_price"),
    ('AV_1,TEA_1,202401,"2,50"', "bad_price"),
)


def write_edge_case_tables(output_dir: Path) -> None:
    """Generate all tables deterministically and write them to ``output_dir`` as Parquet."""
    rng = random.Random(7)
    calendar = _make_calendar()
    wide_sales = _make_wide_sales(rng)
    daily_series = _make_daily_series(rng)
    ids = sorted({row["unique_id"] for row in daily_series})
    tied_forecasts = _make_forecasts(rng, ids, (55, 27))
    tables = {
        "retail_calendar": calendar,
        "wide_units": wide_sales,
        "sell_prices": _add_duplicates_and_skew(rng, _make_prices(rng, calendar)),
        "till_scans": _add_duplicates_and_skew(rng, _make_scans(rng)),
        "unit_corrections": _add_duplicates_and_skew(
            rng, _make_corrections(rng, wide_sales)
        ),
        "price_uploads": [
            {"line_id": k, "file_name": "prices.csv", "line": line}
            for k, (line, _) in enumerate(PRICE_LINES)
        ],
        "hierarchy_specs": _make_specs(),
        "series_attributes": _make_series_attributes(rng, ids),
        "daily_series": _add_duplicates_and_skew(rng, daily_series),
        "issued_forecasts": _add_duplicates_and_skew(
            rng, _make_forecasts(rng, ids, (41, 34, 13, -1))
        ),
        "candidate_forecasts": _add_duplicates_and_skew(
            rng,
            [
                row | {"model": "buyer_plan"}
                for row in _make_forecasts(rng, ids, (55, 27))
            ]
            + [
                row | {"model": model}
                for row in tied_forecasts
                for model in ("depot_tool", "twin")
            ],
        ),
        **_make_order_tables(rng),
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{name}.parquet")


def _add_duplicates_and_skew(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate 10% of the rows, repeat one row to fill a third of the table, and shuffle."""
    rows = rows + rng.sample(rows, len(rows) // 10)
    rows += [rows[len(rows) // 2]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _randomly_null(
    rng: random.Random, value: object, null_rate: float = 0.06
) -> object:
    return None if rng.random() < null_rate else value


def _make_calendar() -> list[dict]:
    days = [FIRST_DAY + dt.timedelta(k) for k in range(CALENDAR_DAYS)]
    return [
        {
            "date": day,
            "wm_yr_wk": 202352 if k < 7 else 202400 + k // 7,
            "weekday": day.strftime("%A"),
            "wday": k % 7 + 1,
            "month": day.month,
            "year": day.year,
            "d": f"d_{k + 1}",
            "event_name_1": "Fête, late" if k % 9 == 0 else None,
            "event_type_1": "Cultural" if k % 9 == 0 else None,
            "event_name_2": "Cup" if k % 6 == 0 else None,
            "event_type_2": (
                ("Cultural", "Sporting")[k % 4 == 0] if k % 6 == 0 else None
            ),
            "snap_av": k % 2,
            "snap_el": k % 3 // 2,
        }
        for k, day in enumerate(days)
    ]


def _make_wide_sales(rng: random.Random) -> list[dict]:
    return [
        {"id": f"{item_store[0]}_{item_store[3]}" + ("" if k == 1 else "_evaluation")}
        | dict(zip(ATTRIBUTES, item_store))
        | {
            f"d_{day}": 0 if k == 3 else _randomly_null(rng, rng.randint(-1, 9))
            for day in range(1, SALES_DAYS + 1)
        }
        for k, item_store in enumerate(ITEM_STORE_ATTRIBUTES)
    ]


def _make_prices(rng: random.Random, calendar: list[dict]) -> list[dict]:
    # Multiples of 0.25 are exact in floating point, so sums that cancel are 0 in any order.
    return [
        {"store_id": store, "item_id": item, "wm_yr_wk": week}
        | {"sell_price": _randomly_null(rng, rng.randint(0, 20) / 4)}
        for item, _, _, store, _ in [
            *ITEM_STORE_ATTRIBUTES[:-1],
            ("UNSOLD", None, None, "AV_1", None),
        ]
        for week in sorted({day["wm_yr_wk"] for day in calendar} | {202360})
        if rng.random() < 0.9
    ]


def _make_scans(rng: random.Random) -> list[dict]:
    start = dt.datetime(2024, 3, 7)
    dst_gap_time = dt.datetime(2024, 3, 10, 2, 30)
    times = [start + dt.timedelta(minutes=rng.randrange(8 * 1440)) for _ in range(400)]
    scans = []
    for scan_id, sold_at in enumerate(
        [*times, *[dst_gap_time] * 3, dt.datetime(2023, 12, 1)]
    ):
        item, _, _, store, _ = rng.choice(
            [*ITEM_STORE_ATTRIBUTES, ("NEW", None, None, "ZU_9", None)]
        )
        scans.append(
            {
                "scan_id": scan_id,
                "store_id": store,
                "item_id": _randomly_null(rng, item),
            }
            | {
                "sold_at": _randomly_null(rng, sold_at),
                "units": _randomly_null(rng, rng.randint(-1, 4)),
            }
            | {"received_at": sold_at + dt.timedelta(hours=rng.randint(-2, 500))}
        )
    return scans


def _make_corrections(rng: random.Random, wide_sales: list[dict]) -> list[dict]:
    ids = [row["id"] for row in wide_sales] + ["TEA_1_AV_1"]
    day_labels = [f"d_{day}" for day in (0, 1, 9, 40, 75, 76, 88, 89)] + [
        "D_9",
        "d_",
        "d_9 ",
        None,
    ]
    return [
        {
            "correction_id": correction_id,
            "id": rng.choice(ids),
            "d": rng.choice(day_labels),
        }
        | {"unit_sales": _randomly_null(rng, rng.randint(0, 30), 0.2)}
        | {
            "received_at": dt.datetime(2024, 3, rng.randint(1, 3)),
            "reason": _randomly_null(rng, "n", 0.8),
        }
        for correction_id in range(200)
    ]


def _make_specs() -> list[dict]:
    specs = {
        "standard": [["cat_id", "dept_id", "item_id"], ["state_id", "store_id"]],
        "location": [["state_id", "store_id"]],
        "planning": [["state_id", "store_id"], ["cat_id", "dept_id"]],
        "three_way": [["cat_id", "dept_id"], ["state_id"], ["store_id"]],
    }
    return [{"spec_name": name, "dimensions": spec} for name, spec in specs.items()]


def _make_daily_series(rng: random.Random) -> list[dict]:
    def add_noise(level: float) -> float:
        return round(level * rng.uniform(0.8, 1.2) * 4) / 4

    # Each series maps to (values in date order, days between its last value and LAST_DS).
    missing = object()
    series = {
        "weekly": ([add_noise(WEEKLY_PATTERN[t % 7]) for t in range(430)], 0),
        "Weekly": (
            [add_noise(WEEKLY_PATTERN[t % 7] * (1 + t / 50)) for t in range(140)],
            0,
        ),
        "weekly ": (
            [
                rng.choice([add_noise(40)] * 8 + [None, missing, -5.0])
                for _ in range(120)
            ],
            2,
        ),
        "exact week": ([WEEKLY_PATTERN[t % 7] for t in range(75)], 0),
        "exact line": ([5 + 0.25 * t for t in range(70)], 0),
        "constant": ([3.5] * 80, 0),
        "zeros": ([0.0] * 60, 0),
        "nulls": ([None] * 60, 0),
        "refunds": ([-add_noise(9) for _ in range(66)], 1),
        'rare, 茶"': (
            [add_noise(50) if rng.random() < 0.15 else 0.0 for _ in range(110)],
            0,
        ),
        "paused": ([7.0] * 5 + [missing] * 50 + [add_noise(9) for _ in range(50)], 0),
        "ended": ([add_noise(20) for _ in range(45)], 70),
        "short": ([add_noise(5) for _ in range(33)], 0),
        "one day": ([4.0], 31),
        "late": ([add_noise(5) for _ in range(9)], 0),
        "unlisted": ([add_noise(30) for _ in range(90)], 0),
    }
    return [
        {"unique_id": series_id, "ds": LAST_DS - dt.timedelta(end_offset + lag), "y": y}
        for series_id, (values, end_offset) in series.items()
        for lag, y in enumerate(reversed(values))
        if y is not missing
    ]


def _make_series_attributes(rng: random.Random, ids: list[str]) -> list[dict]:
    listed_ids = [series_id for series_id in ids if series_id != "unlisted"] + [
        "no history"
    ]
    items = {
        item_store[0]: item_store[:3] for item_store in ITEM_STORE_ATTRIBUTES
    }.values()
    stores = [("AV_W1", "AV"), ("AV_W2", "AV"), ("EL_W1", "EL"), ("X", None)]
    item_stores = rng.sample(
        [item + store for item in items for store in stores], len(listed_ids)
    )
    return [
        {"unique_id": series_id} | dict(zip(ATTRIBUTES, attrs))
        for series_id, attrs in zip(listed_ids, item_stores)
    ]


def _make_forecasts(
    rng: random.Random, ids: list[str], cutoff_lags: tuple[int, ...]
) -> list[dict]:
    return [
        {"unique_id": series_id, "ds": LAST_DS + dt.timedelta(step - lag)}
        | {
            "y_hat": (
                0.0
                if series_id == "zeros"
                else _randomly_null(rng, rng.randint(-8, 120) / 4, 0.02)
            )
        }
        | {"cutoff": LAST_DS - dt.timedelta(lag)}
        for series_id in [*ids, "unknown"]
        for lag in cutoff_lags
        for step in range(rng.choice([28] * 8 + [3, 0]))
    ]


def _make_order_tables(rng: random.Random) -> dict[str, list[dict]]:
    line_items = [
        {
            "l_partkey": _randomly_null(rng, rng.randrange(5)),
            "l_suppkey": rng.randrange(5),
        }
        | {"l_extendedprice": _randomly_null(rng, rng.randrange(4000) / 4)}
        | {
            "l_shipdate": _randomly_null(
                rng, dt.datetime(1998, 1, 9) + dt.timedelta(rng.randrange(900))
            )
        }
        for _ in range(300)
    ]
    return {
        "lineitem": line_items + line_items[:20],
        "part": [
            {"p_partkey": k, "p_type": t} for k, t in enumerate(["A", "A", "B", None])
        ],
        "supplier": [
            {"s_suppkey": k, "s_nationkey": n} for k, n in enumerate([0, 1, 2, None])
        ],
        "nation": [
            {"n_nationkey": k, "n_name": f"N{k}", "n_regionkey": k // 2}
            for k in range(3)
        ],
        "region": [{"r_regionkey": k, "r_name": f"R{k}"} for k in range(2)],
    }
