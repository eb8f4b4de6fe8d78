"""A complete data folder of small edge-case tables. All values, valid or malformed, are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from patronlens.models import Models, PurchaseModel, Scaler, SpendModel
from tests.support import write_data_folder, line, write_parquet

BAD_DATES = [
    None,
    "",
    "  ",
    "2/30/2022",
    "6/7/22",
    "2022-07",
    "2022-1-5",
    "1/5/2023\n",
    "\t1/5/2023",
    "1/1/0000",
]
BAD_AMOUNTS = [
    None,
    "",
    " ",
    "NaN",
    "Infinity",
    "1e999",
    "1,204.50",
    "$4",
    "12d",
    "0x1p3",
    "-3.5",
    "0",
    "-0.0",
]
EDGE_CASE_NAMES = [
    "",
    " ",
    "null",
    'a,"b"',
    "line\nbreak",
    "back\\slash",
    " padded ",
    "é",
    "😀",
    "￮",
    "#tag",
]

SAVED_MODELS = Models(
    scaler=Scaler((200.0, 1.5, 6.0), (220.0, 0.7, 1.3)),
    kmeans={
        0: (1.5, -0.8, -0.8),
        1: (-0.7, 1.4, 1.3),
        2: (-0.6, -0.7, -0.6),
        3: (0.3, 0.3, 0.4),
        5: (40.0, 40.0, 40.0),
        7: (-0.6, 0.4, 0.3),
    },
    bgnbd=PurchaseModel(1.3, 105.0, 0.78, 5.1),
    # With p + q below 1, customers with a single repeat purchase have no expected order value.
    gamma_gamma=SpendModel(0.45, 0.5, 40.0),
)


def _format_date_randomly(rng: random.Random, day: date) -> str:
    return rng.choice(
        [
            f"{day.month}/{day.day}/{day.year}",
            f"{day:%m/%d/%Y}",
            f"{day}",
            f" {day:%m/%d/%Y}  ",
        ]
    )


def _generate_lines(
    rng: random.Random, row_ids: range, start: date, num_days: int, num_customers: int
) -> list[dict]:
    def random_dimension(*common_values: str) -> str | None:
        return (
            rng.choice(common_values)
            if rng.random() < 0.9
            else rng.choice([None, *EDGE_CASE_NAMES, common_values[0].upper()])
        )

    rows = []
    for row_id in row_ids:
        # Leave every August empty, and skew a third of all lines to one customer.
        day = start + timedelta(rng.randrange(num_days))
        day = day.replace(month=7) if day.month == 8 else day
        customer = (
            "COUNTER"
            if rng.random() < 1 / 3
            else f"C{int(num_customers * rng.random() ** 2)}"
        )
        amount = rng.randrange(1, 4_000_000) / 10_000
        row = line(
            row_id,
            customer,
            _format_date_randomly(rng, day),
            rng.choice([f"{amount}", f" +{amount:.5f} ", f"{amount:.8E}"]),
            order_id=f"O{row_id // 3}",
            ship_date=_format_date_randomly(rng, day + timedelta(3)),
            quantity=rng.randrange(9),
            category=random_dimension("Tools", "Toys"),
            region=random_dimension("West", "East"),
            market_segment=random_dimension("Trade", "Home"),
            order_note=rng.choice([None, None, *EDGE_CASE_NAMES]),
            profit=rng.choice([None, math.nan, -12.5, amount / 3]),
            discount=rng.choice([None, math.nan, 0.1]),
        )
        for column, bad_values in {
            "order_date": BAD_DATES,
            "ship_date": BAD_DATES,
            "sales": BAD_AMOUNTS,
            "customer_id": [None, *EDGE_CASE_NAMES],
            "order_id": [None, None, ""],
        }.items():
            if rng.random() < 0.05:
                row[column] = rng.choice(bad_values)
        rows.append(row)
        duplicate_variants = [
            row,
            row,
            row | {"order_date": f"{day}", "sales": f"{amount:.6f}"},
            row | {"profit": None},
            row | {"ship_date": "unknown"},
            row | {"city": "x"},
            row | {"ship_mode": "x"},
            row | {"region": "North"},
        ]
        rows += (
            rng.sample(duplicate_variants, rng.randrange(1, 5))
            if rng.random() < 0.12
            else []
        )
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp in early 2025, often exactly at or just before the monthly refresh time."""
    refresh_time = datetime(2025, rng.randrange(1, 4), 1, 2)
    return refresh_time + rng.choice(
        [timedelta(0), timedelta(microseconds=-1), timedelta(rng.uniform(0, 27))]
    )


def _generate_shop_rows(rng: random.Random) -> list[dict]:
    rows = []
    for shop_id, num_customers, num_rows in [
        (1, 90, 500),
        (2, 20, 20),
        (3, 19, 60),
        (4, 1, 3),
        (5, 41, 150),
    ]:
        for i in range(num_rows):
            rows.append(
                {
                    "shop_id": shop_id,
                    "customer_id": (
                        i
                        if i < num_customers
                        else int(num_customers * rng.random() ** 2)
                    ),
                    "order_id": None if i % 17 == 0 else i // 2,
                    "order_ts": datetime(2023, 1, 1)
                    + timedelta(minutes=rng.randrange(600_000 + 40_000 * shop_id)),
                    "sales": Decimal(rng.randrange(1, 30_000)) / 100,
                }
            )
    corruptions = [
        {"customer_id": None},
        {"order_ts": None},
        {"sales": None},
        {"sales": Decimal(0)},
        {},
    ]
    rows += [row | rng.choice(corruptions) for row in rng.sample(rows, 80)]
    return [*rows, rows[0] | {"shop_id": 6, "sales": Decimal(-1)}]


def _write_warehouse(rng: random.Random, folder: Path) -> None:
    def write_table(name: str, schema: str, rows: list[tuple]) -> None:
        columns = [field.split()[0] for field in schema.split(", ")]
        write_parquet(
            folder / f"{name}.parquet",
            [dict(zip(columns, row)) for row in rows],
            schema,
        )

    def maybe_corrupt(value, *bad_values):
        return value if rng.random() < 0.92 else rng.choice([None, *bad_values])

    line_items = [
        (
            rng.randrange(130),
            maybe_corrupt(rng.randrange(12)),
            rng.randrange(3),
            maybe_corrupt(rng.uniform(1, 900), math.nan, math.inf, -5.0),
            maybe_corrupt(rng.randrange(10) / 100, 1.0),
        )
        for _ in range(500)
    ]
    line_items += [
        item[:2] + (rng.randrange(3),) + item[3:] for item in line_items[:90]
    ]
    write_table(
        "lineitem",
        "l_orderkey bigint, l_partkey bigint, l_linenumber int, l_extendedprice double, "
        "l_discount double",
        line_items,
    )
    write_table(
        "orders",
        "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
        [
            (
                key,
                maybe_corrupt(rng.randrange(25)),
                maybe_corrupt(
                    datetime(2020, 1, 1) + timedelta(hours=rng.randrange(4000))
                ),
            )
            for key in range(10, 150)
        ],
    )
    write_table(
        "customer",
        "c_custkey bigint, c_nationkey int, c_mktsegment string",
        [
            (
                key,
                maybe_corrupt(rng.randrange(5)),
                maybe_corrupt(rng.choice(["AUTO", "auto ", ""])),
            )
            for key in range(23)
        ],
    )
    write_table(
        "part",
        "p_partkey bigint, p_type string",
        [(key, [None, "SMALL", "LARGE"][key % 3]) for key in range(11)],
    )
    write_table(
        "nation",
        "n_nationkey int, n_regionkey int",
        [(key, key % 2) for key in range(4)],
    )
    write_table(
        "region", "r_regionkey int, r_name string", [(0, "ASIA"), (1, "EUROPE")]
    )


def model_rows(runs: dict[int, Models]) -> list[dict]:
    return [
        {"run_id": run_id, **row}
        for run_id, models in runs.items()
        for row in models.to_rows()
    ]


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(7)
    # 2022 has no sales at all.
    history = _generate_lines(rng, range(1, 200), date(2021, 1, 1), 365, 60)
    history += _generate_lines(rng, range(200, 800), date(2023, 1, 1), 730, 150)
    feed_rows = _generate_lines(rng, range(790, 950), date(2024, 12, 1), 100, 200)
    feed_rows += _generate_lines(
        rng, range(950, 990), date(2020, 6, 1), 1500, 150
    ) + rng.sample(history, 40)
    feed_rows += [
        row | {"row_id": 1000 + i} for i, row in enumerate(rng.sample(history, 60))
    ]
    corrected_rows = [
        row | {"row_id": rng.randrange(600, 860)}
        for row in rng.sample(history + feed_rows, 220)
    ]
    corrections = [
        row | {"correction_id": n, "corrected_at": _random_timestamp(rng)}
        for n, row in enumerate(corrected_rows)
    ]
    old_models = Models(
        Scaler((300.0, 1.2, 5.5), (250.0, 0.8, 1.1)),
        {0: (1.0, -1.0, -1.0), 1: (-0.5, 0.5, 0.5)},
        PurchaseModel(2.0, 300.0, 0.2, 0.6),
        SpendModel(3.0, 4.0, 200.0),
    )
    runs = {
        1: old_models,
        2: Models(scaler=old_models.scaler),
        3: Models(bgnbd=old_models.bgnbd),
        9: SAVED_MODELS,
    }
    _write_warehouse(rng, folder)
    return write_data_folder(
        folder,
        order_lines=history,
        order_feed=[
            row | {"received_at": _random_timestamp(rng)}
            for row in rng.sample(feed_rows, len(feed_rows))
        ],
        line_corrections=corrections + corrections[:15],
        shop_transactions=_generate_shop_rows(rng),
        model_params=model_rows(runs),
        training_runs=[
            {
                "run_id": run_id,
                "trained_at": datetime(2024, run_id, 1),
                "best_k": 2,
                "customers_ltv": 5,
                "avg_ltv": ltv,
                "median_ltv": ltv,
                "top10_ltv": ltv,
            }
            for run_id, ltv in {
                1: 700.0,
                2: 100.0,
                4: 50_000.0,
                5: 0.0,
                9: 100.01,
                10: None,
            }.items()
        ],
    )
