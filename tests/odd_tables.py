"""Small synthetic click tables covering the edge cases that the schemas allow.

The data is skewed: one IP has over a third of the clicks and one timestamp a tenth. Timestamps fall
on window boundaries, in a DST gap, before 1970 and in another month. Any column may be null.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clickloom.schema import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# DST starts in New York on this day, so clocks skip from 02:00 to 03:00.
START = datetime(2025, 3, 9, 1, 30)
_OFFSETS = [
    0,
    0.000001,
    0.5,
    59,
    60,
    60.000001,
    120,
    3599,
    3600,
    3600.000001,
    21600,
    21601,
]

_TRAIN_HEADER = "ip,app,device,os,channel,click_time,attributed_time,is_attributed"
_VALID_LINE = "1,2,3,4,5,2025-03-09 02:30:00,,0"

# Synthetic boundary cases and deliberately malformed values.
_IDS = [
    "007",
    "-3",
    "",
    "+7",
    "12.0",
    " 7",
    "７",
    "n/a",
    "-",
    2**63 - 1,
    2**63,
    -(2**63),
]
_TIMES = [
    "",
    "0001-01-01 00:00:00",
    "1582-10-10 00:00:00",
    "9999-12-31 23:59:59",
    "2024-02-29 10:00:00",
    "2025-02-29 10:00:00",
    "0000-01-01 00:00:00",
    "2025-03-09 24:00:00",
    "2025-03-09 23:59:60",
    "2025-03-09T10:00:00",
    "2025-3-9 10:00:00",
    "2025-03-09 10:00:00.5",
    "2025-03-09",
]

CSV_FILES = {
    "train.csv": [
        _TRAIN_HEADER,
        _VALID_LINE,
        _VALID_LINE,
        "",
        _TRAIN_HEADER,
        _VALID_LINE + ",",
        _VALID_LINE * 500,
        "1,2",
        ",,,,,,,",
        *[f"1,{value},3,4,5,2025-03-09 02:30:00,,1" for value in _IDS],
        *[f"1,2,3,4,5,{value},,0" for value in _TIMES],
        *[_VALID_LINE[:-1] + label for label in ("", "2", "yes", "1.0", "01")],
        "x,2,3,4,5,never,,maybe",
    ],
    "test.csv": [
        "app,click_id,ip,os,device,click_time,channel,agent,bid,app",
        *[
            f'2,{value},1,4,3,2025-03-10 00:00:00,5,6" täb,1.50,ignored'
            for value in _IDS
        ],
    ],
    "both.csv": ["click_id," + _TRAIN_HEADER, "not an id," + _VALID_LINE],
    "header_alone.csv": [_TRAIN_HEADER],
    "no_channel.csv": ["ip,app,device,os,click_time,is_attributed", "1,2,3,4,,0", ""],
    "upper_case.csv": [_TRAIN_HEADER.upper(), _VALID_LINE],
    "blank_header.csv": ["", "5", ""],
}


def _random_click(rng: random.Random, day_offsets: tuple[int, ...]) -> tuple:
    if rng.random() < 0.1:
        return (7, 9, 1, 127, 100, START + timedelta(hours=1))
    click_time = START + timedelta(
        days=rng.choice(day_offsets), seconds=sum(rng.choices(_OFFSETS, k=2))
    )
    return (
        7 if rng.random() < 0.3 else rng.choice([None, 0, -5, 2**40, *range(10, 60)]),
        rng.choice([None, 0, 9, 9, 9, 10, 11, 12, 100, 20 + day_offsets[0]]),
        rng.choice([None, 1, 1, 1, -128]),
        rng.choice([None, 0, 127, 127]),
        rng.choice([None, 100, 100, 200, 32766]),
        rng.choices(
            [click_time, None, datetime(1969, 12, 31, 23, 59, 59, 250000)], [30, 2, 1]
        )[0],
    )


def write_rows(output_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Write a click table to Parquet using its declared schema."""
    fields = [column.split() for column in TABLE_SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, output_dir / f"{table_name}.parquet")


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all tables, each in random row order."""
    rng = random.Random(1)

    def add_jitter(timestamp: datetime | None) -> datetime:
        return (timestamp or START) + timedelta(seconds=rng.choice([-1, *_OFFSETS]))

    train = []
    for row_id in [-(2**63), 2**63 - 1, *rng.sample(range(-50, 5000), 500)]:
        click = _random_click(rng, (0, 0, 1, 2, -28))
        label = rng.choices([0, 1, None, 2], [14, 4, 1, 1])[0]
        train.append(
            (
                row_id,
                *click,
                rng.choice([None, add_jitter(click[-1]), add_jitter(click[-1])]),
                label,
            )
        )
    test = [
        (click_id, *_random_click(rng, (2, 3)))
        for click_id in rng.sample(range(5000), 120)
    ]

    feed = []
    for click_id in range(200):
        click = _random_click(rng, (3, 4, 0))
        feed.append(
            (click_id, *click, max(add_jitter(click[-1]), START + timedelta(days=3)))
        )
    reports = []
    for report_id in range(150):
        click_id = rng.choice([5, 999, *rng.sample(range(200), 4)])
        download_time = rng.choice([None, *[add_jitter(feed[click_id % 200][-2])] * 5])
        report_time = START + timedelta(days=rng.choice([3, 4]))
        label = rng.choice([1, 1, 1, 0, None, 2])
        reports.append((report_id, click_id, label, download_time, report_time))

    lines = [
        (name, 10 + 3 * index, text)
        for name in CSV_FILES
        for index, text in enumerate(CSV_FILES[name])
    ]
    tables = {
        "train_clicks": train,
        "test_clicks": test,
        "click_feed": feed + rng.choices(feed, k=30) + feed[:1] * 100,
        "install_reports": reports + rng.choices(reports, k=20),
        "click_file_lines": lines,
    }
    for name, rows in tables.items():
        write_rows(output_dir, name, rng.sample(rows, len(rows)))

    lineitem_columns = {
        "l_orderkey": [1, 1, 2],
        "l_quantity": [0.1, math.nan, 65504.0],
        "l_extendedprice": [0.1, 1e39, None],
        "l_discount": [None, math.nan, None],
        "l_tax": [0.1, -math.inf, 2.0],
    }
    pq.write_table(pa.table(lineitem_columns), output_dir / "lineitem.parquet")
