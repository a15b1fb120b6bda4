"""Builders for small input tables. All test data is synthetic."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cartwake.functions.utc import parse_timestamp
from cartwake.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
NOON = parse_timestamp("2019-03-21 12:00")


def make_arrow_table(name: str, rows: list) -> pa.Table:
    """Build input table ``name`` from tuples or dicts, generating any missing log IDs."""
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    records = [
        (
            {schema.names[0]: row_number, **row}
            if isinstance(row, dict)
            else dict(zip(schema.names, row, strict=True))
        )
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, schema)


def write_shop(folder: Path, **tables: list) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.pop(name, [])), table_path(str(folder), name)
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def make_action(
    session_id: str | None = "s", second: float = 0, page: int | None = 1, **columns
) -> dict:
    """Build an action ``second`` seconds after ``NOON``, with no click or purchase by default."""
    return {
        "log_date": at(second).date(),
        "session_id": session_id,
        "page_id": page,
        "action_time": at(second),
        "click_category_id": -1,
        "click_product_id": -1,
        **columns,
    }


def click(
    user: str = "u",
    second: float = 0,
    ad: str = "1",
    area: str = "north",
    city: str = "A",
    arrives: float | None = None,
) -> dict:
    """Build an ad log record for a click ``second`` seconds after ``NOON``."""
    millis = (at(second) - _EPOCH) // timedelta(milliseconds=1)
    arrived_at = at(second if arrives is None else arrives)
    return {"arrived_at": arrived_at, "value": f"{millis},{area},{city},{user},{ad}"}


DAY = 86_400
_ID_LISTS = [
    "",
    ",",
    "1",
    "1,2",
    "2,1,3",
    "1,1,2,",
    " 7,07,7",
    "x,3,4,1,2",
    "1,2,3,4,5",
    "5,4",
]
_KEYWORDS = [None] * 8 + [
    "",
    " ",
    "\t",
    "Tea",
    " tea ",
    "green \t TEA",
    "茶",
    "CAFÉ",
    "a\nb",
]
_MALFORMED_VALUES = [
    None,
    "",
    ",,,,",
    "1553169600000,north,A,u",
    "1553169600000,north,A,u,",
    "1553169600000,north,A,u,,extra",
    "-1553169600000,north,A,u,1",
    " 1553169600000,north,A,u,1",
    "1553169600000\n,north,A,u,1",
    "15531696000000,north,A,u,1",
    "1553169600.5,north,A,u,1",
    "١٥٥٣,north,A,u,1",
]


def _make_edge_case_actions(rng: random.Random) -> list[dict]:
    """Generate short sessions and a skewed crawler session (a third of the rows) with timestamp ties."""
    ids = count(1)

    def make_row(
        session_id: str | None, user: int | None, second: float, page: int
    ) -> dict:
        category = rng.choice(
            [-1] * 9 + [-2, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12]
        )
        action = make_action(
            session_id,
            second,
            page,
            user_id=user,
            search_keyword=rng.choice(_KEYWORDS),
            click_category_id=category,
            click_product_id=rng.choice(
                [-1, -2, 0, 1, 2, rng.randrange(30), rng.randrange(30)]
            ),
            order_category_ids=rng.choice(_ID_LISTS) if rng.random() < 0.3 else None,
            pay_category_ids=rng.choice(_ID_LISTS) if rng.random() < 0.4 else None,
            city_id=rng.randrange(1, 10),
        )
        action["log_date"] += timedelta(
            days=rng.choice([0] * 20 + [1, 4, 7, 8, 15, -1])
        )
        if rng.random() < 0.01:
            action["action_time"] += timedelta(days=rng.choice([-20_000, -400, 400]))
        null_fields = {
            name: None for name in action if name != "log_date" and rng.random() < 0.02
        }
        return action | null_fields | {"action_id": next(ids) * 7919 % 100_003}

    rows = []
    for session_index in range(220):
        session_id = rng.choice([f"s{session_index}"] * 30 + ["", "会话"])
        user, second, page = (
            rng.randrange(1, 45),
            rng.randrange(-14 * DAY, 8 * DAY, 600),
            1,
        )
        for _ in range(rng.choice([1, 2, 4, 9, 16])):
            rows.append(make_row(session_id, user, second, page))
            page = rng.choice([page % 8 + 1] * 5 + [page, rng.randrange(1, 10)])
            second += rng.choice([0, 0, 0.25, 1, 10, 45, 1800, 1801])
    for _ in range(700):
        second = rng.choice(
            [0, rng.randrange(-14 * DAY, 8 * DAY, 900), rng.randrange(7200)]
        )
        rows.append(make_row("crawler", 7, second, rng.randrange(1, 9)))
    rows += rng.choices(rows, k=40) + [rows[5]] * 120
    rng.shuffle(rows)
    return rows


def _make_edge_case_records(rng: random.Random) -> list[dict]:
    """Generate random clicks, click fraud on both sides of each threshold, and malformed records."""
    users = [str(user) for user in range(1, 45)] + ["", " 7", "07", 'a"b', "u:1"]
    ads = ["1", "1", "1", "2", "2", "3", "10", " 2", 'q"\\', "广告", "a:b"]
    locations = [
        ("north", "A"),
        ("north", "B"),
        ("south", "A"),
        ("NORTH", ""),
        ("", "D"),
    ]
    locations += [("x:y", "z"), ("x", "y:z")]
    delays = [0] * 12 + [2, 599, 660, DAY, DAY + 0.001, 3 * DAY, -300, -DAY, -365 * DAY]
    records = []
    for _ in range(900):
        arrival_offset = rng.choice(
            [rng.randrange(-14 * DAY, 8 * DAY, 600)] * 4
            + [8.5 * DAY + rng.randrange(-4000, 900)]
        )
        user, ad, location = rng.choice(users), rng.choice(ads), rng.choice(locations)
        records.append(
            click(
                user,
                arrival_offset - rng.choice(delays),
                ad,
                *location,
                arrives=arrival_offset,
            )
        )
    records += [click("just under", -9 * DAY + i) for i in range(99)]
    records += [click("on the limit", -9 * DAY + i * 61) for i in range(100)]
    records += [click("over midnight", DAY / 2 - 60 + i) for i in range(120)]
    records += [
        click("slow drip", -10 * DAY, arrives=(i - 70) * DAY / 7) for i in range(110)
    ]
    for day in (-12, -11, -10.5, -3.0005, 0, 6):
        records += [click("7", day * DAY + i * 0.7, "2") for i in range(115)]
    for user_a, user_b in [("r1", "r2"), ("r2", "r3"), ("r3", "3"), ("p1", "p2")]:
        for event_offset in rng.sample(range(-14 * DAY, 8 * DAY), 3):
            records += [
                click(user, event_offset, "3")
                for user in (user_a, user_b, rng.choice(users))
            ]
    records += [
        click("k", 0, "2019-03-21:j", arrives=-13 * DAY),
        click("k:2019-03-21", 0, "j"),
    ]
    for record in rng.choices(records[:900], k=60):
        duplicate_arrived_at = record["arrived_at"] - timedelta(
            seconds=rng.choice([0, 5, 40_000])
        )
        records.append(
            {
                "arrived_at": duplicate_arrived_at,
                "value": record["value"] + rng.choice(["", ",x,y"]),
            }
        )
    records += [
        {"arrived_at": at(8.5 * DAY + 930), "value": value}
        for value in _MALFORMED_VALUES
    ]
    records += [
        {"arrived_at": NOON, "value": f"{millis},north,A,9,1"}
        for millis in (0, "9" * 13)
    ]
    rng.shuffle(records)
    return records


def write_edge_case_shop(folder: Path, seed: int = 1) -> str:
    """Write input tables with skew, ties, duplicates, nulls, bad timestamps and unusual strings."""
    rng = random.Random(seed)
    start, end = date(2019, 3, 8), date(2019, 3, 27)
    return write_shop(
        folder,
        user_visit_action=_make_edge_case_actions(rng),
        ads_log=_make_edge_case_records(rng),
        ad_blacklist=[("3",), ("07",), ("12",), ("never seen",)],
        user_info=[
            (
                user,
                (
                    30
                    if user == 7
                    else rng.choice([None, -1, 0, 19, 20, 35, 41, 50, 51, 59, 60])
                ),
                rng.choice([None, "", "trade01", "trade02", " trade01"]),
                rng.choice([None, 0, 0, 1, 1, 9]),
            )
            for user in range(1, 40)
        ],
        product_info=[
            (product, rng.choice([None, "", "pen", "pen", "Pen", f"item {product}"]))
            for product in range(26)
        ],
        city_info=[
            (1, "A", "north"),
            (2, "B", "north"),
            (2, "B", "north"),
            (3, "C", "north"),
            (3, "城", "south"),
            (4, "A", "north"),
            (5, None, "south"),
            (6, "null", "south"),
            (7, "D", None),
            (8, "E", "unknown"),
        ],
        analysis_task=[
            (
                "plain",
                start,
                end,
                None,
                None,
                None,
                None,
                None,
                None,
                None,
                "1,2,3,4,5,6,7",
            ),
            ("", start, start, None, None, "", ",", None, "", "", "1,1,2,x,3,4,"),
            (
                "007",
                start,
                end,
                20,
                50,
                "trade01,,trade02",
                None,
                1,
                None,
                None,
                "1,2,1,2",
            ),
            (
                "../a=b",
                start,
                end,
                None,
                35,
                None,
                "1, 2,3,3",
                None,
                None,
                "07,-1,3",
                "2, 3,4,5",
            ),
            ("words", start, end, None, None, None, None, None, "Tea,茶, ", None, "1"),
            (
                "open",
                date(1900, 1, 1),
                date.max,
                0,
                None,
                None,
                None,
                None,
                None,
                None,
                "2,3",
            ),
            ("nobody", start, end, 70, 10, None, None, None, None, None, None),
            ("reversed", end, start, None, None, None, None, None, None, None, "1,2"),
            ("undated", None, end, None, None, None, None, None, None, None, "1,2"),
        ],
    )
