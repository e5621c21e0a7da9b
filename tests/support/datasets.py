"""Small test datasets. All IDs, addresses and malformed lines are synthetic."""

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from itertools import combinations
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kithstar import schemas

START_TIME = datetime(2024, 1, 31, 18, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# The last two IDs sort in opposite orders as UTF-8 bytes and as UTF-16 code units.
_USERS = [*map(str, range(44)), "07", "7 ", "é", "Ａ", "\U0001f600"]
_BUSINESSES = [*(f"b{n}" for n in range(22)), "b1 ", "\tb2", "B3", "", "shop", "Shop"]
_LOCALITIES = [
    "Palo Alto",
    "palo alto",
    "ÉVORA",
    " tr",
    "o",
    "st. x",
    "10%",
    "_",
    "",
    None,
]
_STARS = [1.0, 1.0, 2.0, 3.0, 3.5, 4.0, 5.0, 5.0, 5.0, 5.0]
_EDGE_CASE_STARS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0, 7.25]


def to_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Convert rows to an Arrow table with the given "name type, ..." schema."""
    columns = dict(column.split() for column in schema.split(", "))
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame through Arrow so that reading it needs no Python worker."""
    return spark.createDataFrame(to_arrow_table(schema, rows))


def write_dataset(data_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write one Parquet file per table and return the directory. Omitted tables are empty."""
    for name, schema in schemas.TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    """Read a table from a dataset directory as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def make_symmetric_adjacency(pairs: Iterable[tuple]) -> list[tuple]:
    """Build adjacency rows that link each pair of users in both directions."""
    return [(str(a), [str(b)]) for pair in pairs for a, b in (pair, pair[::-1])]


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write a text file and return its path."""
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_output_lines(output_dir: Path | str) -> list[str]:
    """Read the lines of all part files in a text output directory, in filename order."""
    parts = sorted(Path(output_dir).glob("part-*"))
    return "".join(part.read_text(encoding="utf-8") for part in parts).split("\n")[:-1]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all tables with hubs, ties, boundary timestamps, nulls, padding and duplicates."""
    rng = Random(seed)
    adjacency = _make_adjacency(rng)
    businesses = _make_businesses(rng)
    user_ids = [*_USERS, None, "", "ghost"]
    tables = {
        "adjacency": adjacency,
        "adjacency_lines": _make_adjacency_lines(adjacency),
        "reviews": [_make_review(rng, range(400)) for _ in range(420)],
        "review_lines": _make_review_lines(rng),
        "businesses": businesses,
        "business_lines": _make_business_lines(
            businesses[:20] + _make_businesses(rng)[:20]
        ),
        "pair_requests": [
            (rng.choice(user_ids), rng.choice(user_ids)) for _ in range(300)
        ],
        "localities": [(name,) for name in _LOCALITIES],
        "review_feed": _make_review_feed(rng),
        "friend_changes": _make_friend_changes(rng),
    }
    for rows in tables.values():
        rows.extend(rng.sample(rows, len(rows) // 10))
        rng.shuffle(rows)
    tables["pair_requests"].append(("4", " "))
    tables["account_verdicts"] = _make_account_verdicts(rng) * 2
    return tables


def _make_adjacency(rng: Random) -> list[tuple]:
    user_ids = _USERS[:36] + _USERS[44:]
    pairs = [("0", "4"), *combinations(_USERS[10:16], 2)]
    pairs += [rng.sample(user_ids, 2) for _ in range(35)]
    pairs += [(hub, user) for hub in "123" for user in rng.sample(user_ids, 24)]
    pairs += [
        *zip(_USERS[35:39], _USERS[36:40], strict=True),
        ("40", "41"),
        (" ", "5"),
        (" ", "4"),
    ]
    friend_lists: dict[str, list] = {}
    for user, entry in make_symmetric_adjacency(pairs):
        friend_lists.setdefault(user, []).extend(entry)
    rows = [("42", None), ("43", []), (None, ["1"]), ("", ["1"]), ("a,b", ["1"])]
    rows += [(f"copy{n}", _USERS[:10] + _USERS[20 : 20 + n // 2]) for n in range(7)]
    rows.append(("hub copy", friend_lists["1"][1:]))
    for user, entries in friend_lists.items():
        entries += rng.sample(
            [user, None, "", "ghost", "x\ty", *user_ids[:9]], rng.randrange(3)
        )
        split_index = rng.randrange(len(entries))
        rows += [(user, entries[: split_index + 1]), (user, entries[split_index:])]
    return rows


def _make_adjacency_lines(adjacency: list[tuple]) -> list[tuple]:
    lines = [
        f"{user or ''}\t" + ",".join(e or "" for e in ids or [])
        for user, ids in adjacency
    ]
    return [
        (line,)
        for line in (*lines, "", "  ", "9", "9 1,2", "8\t,,", "0\t4,\textra\t7", "\t")
    ]


def _make_review(rng: Random, id_range: range) -> tuple:
    number = rng.choice(id_range)
    return (
        (
            rng.choice([None, ""])
            if rng.random() < 0.03
            else f"r{number}{'xyz'[: number % 4]}"
        ),
        rng.choice(
            rng.choice(
                [_USERS, _USERS, [*_USERS[10:16], None, ""], ["1", "1", "2", "5"]]
            )
        ),
        rng.choice(
            rng.choice([[*_BUSINESSES, None, "gone"], _BUSINESSES, ["b0", "b0", "b1"]])
        ),
        rng.choice(_EDGE_CASE_STARS if rng.random() < 0.1 else _STARS),
    )


def _make_review_lines(rng: Random) -> list[tuple]:
    rows = (_make_review(rng, range(350, 500)) for _ in range(200))
    lines = [
        "::".join("" if field is None else str(field) for field in row) for row in rows
    ]
    raw_stars = [
        "4",
        "4.0",
        " 4.0\t",
        "+.5e1",
        "4.",
        "1e999",
        "4d",
        "0x4p0",
        "4,5",
        "٤",
        "4 ",
        "",
    ]
    lines += [f"odd::1::b0::{stars}" for stars in raw_stars]
    lines += [
        "",
        " ",
        "r::u::b",
        "r,u,b,4",
        "r:::u::b0::3::extra",
        "z::1::b0::0",
        "z::1::b0::-0.0",
    ]
    return [(line,) for line in lines]


def _make_businesses(rng: Random) -> list[tuple]:
    addresses = [
        "1 Oak StSte 2Palo Alto, CA 94301",
        "1 oak st., ste 2 PALO ALTO, CA 94301",
        " 9 Palo Alto AveÉvora, QB 00918-1234\t",
        '5 "Elm"|Rear\tTroy, NY 12180',
        "7 Palo  Alto, ca 94301",
        "8 Palo AltoSt. X, XD 0334",
        "10% Old Troy, NY 12181 ",
        "",
        None,
    ]
    categories = [
        "List(Food, Tea & Cake)",
        " List(Tea & Cake,, Bars (Old) , Food) ",
        "List(food)",
        "list(food)",
        "List()",
        "List(Food, Ba",
        "\tList(Toys)",
        None,
    ]
    ids = [*_BUSINESSES[:-1], *rng.choices(_BUSINESSES[:-1], k=20), None]
    rows = [
        (id_, rng.choice(addresses), rng.choice(categories))
        for id_ in ids
        if id_ != "\tb2"
    ]
    return [
        ("b0", addresses[0], categories[0]),
        ("twin", addresses[1], categories[0]),
        *rows,
    ]


def _make_business_lines(businesses: list[tuple]) -> list[tuple]:
    lines = ["::".join(field or "" for field in row) for row in businesses]
    return [
        (line,)
        for line in (*lines, "", "b", "b::c", "a:::b::c", "new::x::", "d::e::f::g")
    ]


def _make_timestamps(rng: Random) -> tuple:
    """Generate (changed_at, received_at) at or one microsecond off the jobs' time boundaries."""
    microsecond = timedelta(microseconds=1)
    changed_at = START_TIME + timedelta(
        hours=rng.choice([0, 0, 6, 168, 720, 1500]) + rng.randrange(5) / 2
    )
    changed_at += rng.choice([0, 0, 0, 1]) * microsecond
    delay = (
        timedelta(hours=rng.choice([0, 0, 0, -1, 24, 24]))
        + rng.randrange(2) * microsecond
    )
    return None if rng.random() < 0.03 else changed_at, changed_at + delay


def _make_review_feed(rng: Random) -> list[tuple]:
    actions = ["new"] * 12 + ["edit", "edit", "delete", "delete", "NEW", None]
    id_range = range(330, 500)
    return [
        (n, *_make_review(rng, id_range), rng.choice(actions), *_make_timestamps(rng))
        for n in range(500)
    ]


def _make_friend_changes(rng: Random) -> list[tuple]:
    actions = ["add"] * 7 + ["remove"] * 4 + ["ADD", None]
    user_ids = [*"0112234", "new", "", None]
    return [
        (n, *rng.choices(user_ids, k=2), rng.choice(actions), *_make_timestamps(rng))
        for n in range(300)
    ]


def _make_account_verdicts(rng: Random) -> list[tuple]:
    accounts = [*_USERS[:30], "07", "ghost", "", None]
    verdicts = ["fraud", "genuine", "genuine", "unclear", "FRAUD", None]
    cases = [
        (rng.choice(accounts), rng.choice(verdicts), rng.randrange(3))
        for _ in range(70)
    ]
    cases += [(user, "fraud", 3) for user in ("1", "42", "43")]
    return [
        (n, *case, START_TIME + timedelta(hours=hour))
        for n, (*case, hour) in enumerate(cases)
    ]
