"""Helpers for building small test datasets. All rows, including corrupted ones, are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexmast.sources.tables import SCHEMAS, get_table_path

NAN, INF = float("nan"), float("inf")

_TOWN_CENTERS = [
    (50.5, 11.25),
    (50.5, 11.25),
    (0, 0),
    (-17, 179.9375),
    (-17, -179.9375),
    (89.5, 40),
]
_INVALID_POSITIONS = [
    (NAN, 11.0),
    (50.0, NAN),
    (None, 11.0),
    (None, None),
    (999.0, 999.0),
    (INF, 1.0),
]
_CREATED_TIMESTAMPS = [
    None,
    *(datetime(year, 12, 31, 23, tzinfo=UTC) for year in (1990, 2012, 2013, 2021)),
]
_WORDS = "the The of null NaN ko'l Brén_x2y bre\u0301n \u212aelvin".split()
_WORDS += "İx straße ΟΔΟΣ 𐐀𐐁 a1b — 42 📖".split()
_NUMERIC_STRINGS = [
    "",
    " 7 ",
    "+6",
    "1.5",
    "x",
    "1e2",
    "-.5",
    "5.",
    "NaN",
    "nan",
    "Infinity",
    "-Infinity",
]
_NUMERIC_STRINGS += [
    "+Infinity",
    "1d",
    "0x1p3",
    "\t1",
    '"1"',
    "\u0663",
    2**31,
    -(2**31),
    "1\u2028",
]


def make_timestamp(day: int, hour: float = 0) -> datetime:
    """Return a UTC timestamp for the given day and hour in March 2024."""
    return datetime(2024, 3, day, tzinfo=UTC) + timedelta(hours=hour)


def write_table(path: Path | str, table_name: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the named table's schema, filling missing fields with null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_data_dir(folder: Path, **tables: list[dict]) -> str:
    """Write the given tables to a data directory and return its path. Other tables are empty."""
    for table_name in SCHEMAS:
        write_table(
            get_table_path(str(folder), table_name),
            table_name,
            tables.get(table_name, []),
        )
    return str(folder)


def write_text_files(folder: Path, **files: list[str]) -> str:
    """Write each list of lines to a text file and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def read_part_files(folder: Path | str) -> list[list[str]]:
    """Return the lines of each Spark part file, ordered by file name."""
    parts = sorted(Path(folder).glob("part-*"))
    return [part.read_text(encoding="utf-8").split("\n")[:-1] for part in parts]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate all tables with nulls, NaNs, duplicates, exact ties, hot keys and sparse IDs."""
    rng = random.Random(7)
    return {
        "towers": [
            {
                "seq": seq,
                "created": _CREATED_TIMESTAMPS[seq % len(_CREATED_TIMESTAMPS)],
                **_random_tower(rng),
            }
            for seq in _random_ids(rng, 400)
        ],
        "tower_updates": _add_duplicates(
            rng, [_random_report(rng, i) for i in _random_ids(rng, 200)]
        ),
        "book_lines": _add_duplicates(rng, _random_book_lines(rng)),
        "documents": [
            {
                "doc_id": i,
                "text": _random_text(rng),
                "lang": rng.choice(["en", "en", "EN", "", None]),
            }
            for i in _random_ids(rng, 40)
        ]
        + [{"doc_id": 2**62, "text": "all\nalike", "lang": "xx"}],
        "cluster_points": [
            _random_labelled_point(rng, i) for i in _random_ids(rng, 700)
        ]
        + [{"point_id": 2**62, "run_id": 0, "cluster_id": 1, "lat": 1.5, "lon": 1.5}],
        "tower_lines": _random_file_lines(rng, _random_tower_fields),
        "cluster_lines": _random_file_lines(rng, _random_cluster_fields),
    }


def _random_ids(dice, n):
    """Return n distinct, shuffled IDs: half consecutive, the rest spread over a 62-bit range."""
    ids = [*range(-3, n // 2 - 3), *dice.sample(range(-(2**61), 2**61), n - n // 2)]
    return dice.sample(ids, n)


def _add_duplicates(dice, rows):
    rows = rows + dice.sample(rows, len(rows) // 10) + rows[:1] * 30
    return dice.sample(rows, len(rows))


def _random_position(dice):
    """Return a random (lat, lon). Finite values are multiples of 2 ** -10, so sums are exact in any order."""
    if dice.random() < 0.06:
        return dice.choice(_INVALID_POSITIONS)
    center = dice.choice(_TOWN_CENTERS)
    return (
        center
        if dice.random() < 0.3
        else tuple(x + dice.randint(-60, 60) / 1024 for x in center)
    )


def _random_tower(dice):
    lat, lon = _random_position(dice)
    return {
        "radio": dice.choices(
            ["LTE", "GSM", "lte", "LTE ", "", None], [6, 12, 1, 1, 1, 1]
        )[0],
        "mcc": dice.choices([801, -5, None], [8, 2, 1])[0],
        "net": dice.choices([1, 6, 3, -1, None], [8, 4, 2, 2, 1])[0],
        "area": dice.choices([20480, 2**40, None], [8, 3, 1])[0],
        "cell": dice.choice([*range(-1, 30), 2**33, None]),
        "lat": lat,
        "lon": lon,
        "samples": dice.choice([None, -1, 0, 1, 7, 2**31 - 1]),
        "updated": dice.choice(
            [None, make_timestamp(1), make_timestamp(2, 6), make_timestamp(3, 23.5)]
        ),
    }


def _random_report(dice, update_id):
    landed_at = dice.choice(
        [
            make_timestamp(1),
            make_timestamp(3),
            make_timestamp(3, 1e-6),
            make_timestamp(3, 23.99),
            make_timestamp(4),
            make_timestamp(9),
        ]
    )
    return {"update_id": update_id, **_random_tower(dice), "landed_at": landed_at}


def _random_text(dice):
    if dice.random() < 0.2:
        return dice.choice([None, "", " 1812 "])
    rare_words = ["".join(dice.choices("abc", k=5)) for _ in range(dice.randint(0, 3))]
    return " ".join(dice.choices(_WORDS, k=dice.randint(1, 9)) + rare_words)


def _random_book_lines(dice):
    lines = [
        {
            "book_id": book_id,
            "line_no": line_no,
            "line": _random_text(dice),
            "scanned_at": dice.choice(
                [
                    None,
                    make_timestamp(1, 23.9),
                    make_timestamp(2),
                    make_timestamp(1) - timedelta(days=20_000.5),
                ]
            ),
            "landed_at": dice.choice(
                [
                    make_timestamp(2),
                    make_timestamp(28, 23.99),
                    make_timestamp(29),
                    make_timestamp(31, 20),
                ]
            ),
        }
        for book_index, book_id in enumerate(_random_ids(dice, 14))
        for line_no in _random_ids(dice, 8 if book_index else 60)
    ]
    return [
        *lines,
        {"book_id": 99, "line_no": 1, "line": None, "landed_at": make_timestamp(1)},
    ]


def _random_labelled_point(dice, point_id):
    lat, lon = (NAN if x is None else x for x in _random_position(dice))
    if dice.random() < 0.1:
        # Create several clusters whose centroids differ only by floating-point rounding.
        cluster_id = dice.randint(50, 53)
        lat = 50.6
        lon = 11.2
    else:
        cluster_id = dice.choice([-1, 2**40, *[7] * 12, *range(20)])
    run_id = dice.choice([-4, 1, 1, 2**35])
    return dict(
        point_id=point_id, run_id=run_id, cluster_id=cluster_id, lat=lat, lon=lon
    )


def _random_file_lines(dice, make_fields):
    rows = []
    for file_id, n_lines in {-2: 40, 9: 150, 10: 60, 2**50: 1}.items():
        for line_no in _random_ids(dice, n_lines):
            fields = make_fields(dice)
            fields = [
                dice.choice(_NUMERIC_STRINGS) if dice.random() < 0.1 else field
                for field in fields
            ]
            truncated_fields = fields[: dice.choice([0, 2, 7, 8, *[99] * 20])]
            line = ",".join(map(str, truncated_fields)) + dice.choice(
                ["", "", "", " ", ",,more"]
            )
            rows.append({"file_id": file_id, "line_no": line_no, "line": line})
    return rows


def _random_tower_fields(dice):
    tower = _random_tower(dice)
    return [
        *map(tower.get, ["radio", "mcc", "net", "area", "cell", "unit", "lon", "lat"]),
        0,
        "\\",
    ]


def _random_cluster_fields(dice):
    return [dice.choice([-1, *[7] * 12, *range(20)]), *_random_position(dice)]
