"""Small input tables covering edge cases. All values, including the malformed lines, are synthetic."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tallytree.operators.declared import DeclaredTree
from tallytree.plans.meters import METER_TREE
from tests.support import INFINITY, NAN, make_arrow_table, write_inputs

METERS = DeclaredTree(METER_TREE).nodes
LARGE_ID = 2**53 + 1

PRODUCTS = [
    (1, "CLEANING", 1, 0),
    (2, "CLEANING", 1, 1),
    (10, "CLEANING", 10, None),
    (LARGE_ID, "CLEANING", 10, 0),
    (-4, "CLEANING", -7, 1),
    (5, "CLEANING", None, 0),
    (6, "CLEANING ", 1, 0),
    (7, 'TEA, "CAFÉ"', 1, 1),
    (8, None, 3, 0),
    (9, "", 3, 0),
    (11, "CLEANING", 100, 0),
    (12, "CLEANING", 1, 0),
    (13, "CLEANING", 1, 0),
]
# Items that launch late, are discontinued, or have a one-year gap; item 404 is not in PRODUCTS.
_YEARS_SOLD = {11: {2017}, 12: {2015}, 13: {2015, 2017}}

STORES = [
    (1, "Ash", "North", "A", 1),
    (12, "Ash", "South", "B", None),
    (LARGE_ID, "Elm", "south", "B", 2),
    (4, "Oak", None, "A", 1),
    (5, "Fir", "East", "C", 3),
]

HOLIDAYS = [
    (3, date(2015, 12, 25), "Event", "Local", "Zürich ", "two\nlines", True),
    (1, date(2015, 12, 25), None, None, None, None, None),
    (2, date(2015, 12, 25), "Holiday", None, None, "x", False),
    (4, date(2015, 12, 28), "", "National", 'a "b",\r\nc', None, False),
    (5, date(2016, 1, 1), "holiday", "Regional", "\\N", "", True),
    (6, date(2017, 1, 2), "Ålesund", None, " ", None, None),
    (7, None, "Lost", "Local", "Nowhere", None, False),
    (8, date(2014, 1, 1), "Unsold", "Local", "Before", None, False),
]

UPLOADED_LINES = [
    "id,date,store_nbr,item_nbr,unit_sales,onpromotion",
    "\N{ZERO WIDTH NO-BREAK SPACE}id,date,store_nbr,item_nbr,unit_sales,onpromotion",
    "1,2017-08-02,12,1,5.5,True",
    '"2","2017-08-02","012","001","-3","FALSE"',
    '3,2017-08-20,1,2,"",',
    "3,2017-08-20,1,2,,",
    "4,2015-12-25,12,2,7,false",
    f"5,2016-02-29,{LARGE_ID},999999999999999999,0.125,",
    "6,2017-02-29,1,1,1,true",
    "7,0000-01-01,1,1,1,true",
    "8,2017-8-2,1,1,1,true",
    "9,2017-08-02,1,1234567890123456789,1,true",
    "10,2017-08-02, 1,1,1,true",
    "11,2017-08-02,1,1,1e3,true",
    "12,2017-08-02,1,1,NaN,true",
    '13,2017-08-02,1,1,"1,5",true',
    "14,2017-08-02,1,1,5.,yes",
    '15,2017-08-02,"1,1,1,true',
    "16,2017-08-02,١,1,1,true",
    "17,2017-08-02,1,1,1,true\r",
    "18,2017-08-02,1,1,1,true\n",
    "19,2017-08-02,1,1,1",
    "20,2017-08-02,1,1,1,true,",
    "-21,2017-08-02,1,1,1,true",
    "9" * 50_000,
    ",,,,,",
    "",
    "   ",
    "\t",
    None,
]

TREE_EDGES = [
    ("root", ["a", "b", None, "a"]),
    ("root", ["A", "a "]),
    ("a", ["a1", "a2", "shared"]),
    ("a", ["a1", "a2", "shared"]),
    ("b", ["shared"]),
    ("shared", ["below shared"]),
    ("a1", ["only"]),
    ("only", ["x", "y", "z"]),
    ("alone", None),
    ("empty", []),
    ("loop", ["loop", "below loop"]),
    ("c1", ["c2"]),
    ("c2", ["c3", "bridge"]),
    ("c3", ["c1"]),
    ("bridge", ["d1"]),
    ("d1", ["d2"]),
    ("d2", ["d1", "tail"]),
]

# Levels by plan: mixed valid and invalid series, total only, missing total, and a single chain.
_PLAN_LEVELS = {
    1: [
        "total",
        "class_1",
        "class_10",
        "class_2",
        "class_1-item_1",
        "class_1-item_2",
        "class_1-item_10",
        "class_10-item_1",
        "class_10-item_4",
        "class_3-item_1",
        "Total",
        "class_1 ",
        "class_1\n",
        "class_x-item_1",
        "class_١",
    ],
    2: ["total"],
    3: ["class_1", "class_1-item_1"],
    LARGE_ID: ["total", "class_01", "class_01-item_1"],
}

LEAF_MAPPINGS = [
    (1, "class_1-item_1", "class_1-item_1", 0.5),
    (1, "class_1-item_1", "class_1-item_1", 0.5),
    (1, "class_1-item_2", "total", 0.25),
    (1, "class_1-item_2", "class_1", -0.75),
    (1, "class_1-item_2", "class_3-item_1", 9.0),
    (1, "class_10-item_1", "class_10", 1.0),
    (1, "class_10-item_1", "class_10-item_4", -1.0),
    (1, "class_10-item_4", "total", NAN),
    (1, "class_2", "total", 1.0),
    (1, "class_2", "class_1", -1.0),
    (1, "class_2", "class_10", -1.0),
    (1, "class_1", "total", 1.0),
    (2, "total", "total", 1.0),
    (LARGE_ID, "class_01-item_1", "total", None),
    (404, "total", "total", 1.0),
]


def write_edge_case_tables(folder: Path) -> str:
    """Write all input tables and return the folder path."""
    rng = Random(7)
    return write_inputs(
        folder,
        daily_sales=_make_sales(rng),
        products=PRODUCTS,
        stores=STORES,
        oil_prices=[
            (day, _maybe_null_or_non_finite(rng, 50.0 + day.day))
            for day in _make_sale_dates()[2:]
        ],
        holiday_events=HOLIDAYS,
        sales_uploads=[
            (i, f"file {i // 4}", line) for i, line in enumerate(UPLOADED_LINES)
        ],
        team_forecasts=_make_forecasts(rng),
        forecast_revisions=_make_revisions(rng),
        leaf_mappings=LEAF_MAPPINGS,
        site_meters=make_arrow_table("site_meters", _make_readings(rng), METERS),
        tree_edges=TREE_EDGES,
        node_forecasts=_make_node_forecasts(rng),
        lineitem=_make_shipments(rng),
        part=[
            (k, ["B#1", "B#10", None][k % 3], "STANDARD" if k else "SMALL")
            for k in range(8)
        ],
    )


def _maybe_null_or_non_finite(rng: Random, value: float) -> float | None:
    return (
        rng.choice([None, NAN, INFINITY, -INFINITY]) if rng.random() < 0.08 else value
    )


def _date_range(start: date, count: int, step: int = 1) -> list[date]:
    return [start + timedelta(step * i) for i in range(count)]


def _make_sale_dates() -> list[date]:
    year_boundary_dates = _date_range(date(2015, 12, 20), 20) + _date_range(
        date(2016, 12, 27), 16
    )
    return (
        year_boundary_dates
        + _date_range(date(2016, 2, 1), 12, 23)
        + _date_range(date(2017, 7, 28), 8)
    )


def _make_sales(rng: Random) -> list[tuple]:
    rows = []
    for day in [*_make_sale_dates(), None]:
        for item in [*(product[0] for product in PRODUCTS), 404, None]:
            if day and day.year not in _YEARS_SOLD.get(item, {day.year}):
                continue
            for store in rng.choices(
                [1, 12, 12, LARGE_ID, 4, 404, None], k=rng.randrange(4)
            ):
                unit_sales = _maybe_null_or_non_finite(rng, rng.randrange(-8, 200) / 8)
                delay = timedelta(
                    rng.choice([1, 1, 1, 600]), microseconds=rng.randrange(2)
                )
                received_at = (
                    datetime.fromordinal((day or date(2017, 1, 1)).toordinal()) + delay
                )
                on_promotion = rng.choice([True, False, None])
                rows.append(
                    (len(rows), day, store, item, unit_sales, on_promotion, received_at)
                )
    rows += rows[::9]
    rng.shuffle(rows)
    return rows


def _make_forecasts(rng: Random) -> list[tuple]:
    rows = [(1, date(2017, 8, 2), "class_3-item_1", 1.0, 2.0)]
    for plan_id, levels in _PLAN_LEVELS.items():
        for level in levels:
            for day in rng.sample(_date_range(date(2017, 6, 16), 24, 3), 20):
                scale = 5 if "item" in level else 20
                actual = (
                    None if day > date(2017, 8, 15) else float(rng.randrange(scale))
                )
                forecast = (
                    actual if level == "class_1-item_2" else rng.uniform(-1, scale)
                )
                values = (
                    _maybe_null_or_non_finite(rng, value)
                    for value in (actual, forecast)
                )
                rows.append((plan_id, day, level, *values))
    late_start_levels = ["total", "class_1", "class_1-item_1", "class_1-item_2"]
    rows += [(5, date(2017, 8, 9), level, 3.0, 4.0) for level in late_start_levels]
    rows += [(1, date(2017, 8, 18), "class_2-item_1", None, 4.0)]
    rows += rows[::5]
    rng.shuffle(rows)
    return rows


def _make_revisions(rng: Random) -> list[tuple]:
    rows = []
    for revision_id in range(60):
        plan_id = rng.choice([1, 1, 1, 3, 404])
        level = rng.choice(_PLAN_LEVELS[1][:11])
        day = rng.choice([date(2017, 8, 12), date(2017, 8, 18), date(2017, 9, 1)])
        forecast = rng.choice([None, NAN, *map(float, range(8))])
        issued_at = datetime(2017, 8, 1, rng.randrange(3))
        rows.append((revision_id, plan_id, day, level, forecast, issued_at))
    return rows + rows[::4]


def _make_readings(rng: Random) -> list[tuple]:
    rows = []
    # The first site spans New York's DST gap; the others test the minimum history length.
    for site, n_hours in [(1, 400), (LARGE_ID, 346), (3, 336), (4, 335), (5, 1)]:
        for hour in range(n_hours):
            hour_start = datetime(2019, 3, 1, site % 7) + timedelta(hours=hour)
            for _ in range(1 if hour in (0, n_hours - 1) else rng.choice([0, 1, 1, 2])):
                mean = 20 + hour / 50 + 5 * math.sin(hour * math.tau / 24)
                values = [
                    _maybe_null_or_non_finite(rng, rng.gauss(mean, 3))
                    for _ in METERS[1:]
                ]
                offset = rng.choice([timedelta(0), timedelta(hours=1, microseconds=-1)])
                rows.append((site, hour_start + offset, *values, None))
    rows += rows[::40]
    rng.shuffle(rows)
    return rows


def _make_node_forecasts(rng: Random) -> list[tuple]:
    names = sorted(
        {name for edge in TREE_EDGES for name in [edge[0], *(edge[1] or [])] if name}
    )
    rows = [("unknown", datetime(2019, 10, 15, 5), 1.0, 1.0)]
    for name in names:
        for hour in rng.choices(range(3), k=rng.randrange(6)):
            variance = _maybe_null_or_non_finite(
                rng, rng.choice([-1.0, 0.0, 0.5, 4.0, 900.0])
            )
            forecast = _maybe_null_or_non_finite(rng, rng.uniform(-10, 30))
            rows.append((name, datetime(2019, 10, 15, hour), forecast, variance))
    return rows


def _make_shipments(rng: Random) -> list[tuple]:
    ship_dates = [
        datetime(year, month, 28, 23)
        for year in (1999, 2000, 2001)
        for month in (1, 2, 12)
    ]
    return [
        (
            rng.randrange(9),
            _maybe_null_or_non_finite(rng, float(i)),
            rng.choice([*ship_dates, None]),
        )
        for i in range(90)
    ]
