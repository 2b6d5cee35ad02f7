"""Small season datasets for tests. All names, keys and lines are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from seasonkeep.plans.quality_sql import NUMERIC_FEATURES
from seasonkeep.schemas import TABLE_COLUMNS

HOUSE_ACCOUNT_KEY = 4_999_999_999

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows, using the named input table's schema."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in TABLE_COLUMNS[table_name].items()
        }
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_example_season() -> dict[str, list[tuple]]:
    """Build a season with six customers whose features are easy to compute by hand."""
    parse_ts = datetime.fromisoformat
    loaded_at = datetime(2024, 3, 5, 3)
    visits = [
        (101, 1, 1, "2024-01-05", "2024-01-07"),
        (102, 2, 1, "2024-01-13", "2024-01-13"),
        (103, 1, 1, "2024-02-28", "2024-03-02"),
        (201, 1, 2, "2024-01-07 23:00", "2024-01-08 01:00"),
        (301, 2, 3, "2024-01-10", "2024-01-11"),
        (302, 4, 3, "2024-01-12", "2024-01-12"),
        (501, 4, 5, "2024-02-01", "2024-02-05"),
        (502, 1, 5, "2024-02-01", "2024-02-02"),
        (503, 4, 5, "2024-02-10", "2024-02-10"),
        (601, 99, 6, "2024-01-20", "2024-01-21"),
    ]
    purchases = [
        (1, 101, 1, "2024-01-05", "Rental"),
        (2, 101, 1, "2024-01-06", "RENTAL"),
        (3, 101, 1, "2024-01-06", "lesson"),
        (4, 102, 1, "2024-01-13", "Food"),
        (5, 999, 2, "2024-01-07", "Lesson"),
        (6, 301, 3, "2024-01-10", None),
        (7, 601, 6, "2024-01-20", "Rental"),
    ]
    return {
        "resorts": [(1, "alpine", "CO"), (2, "Bowl", "CA"), (4, "cirque", "UT")],
        "guests": [
            (1, 34, True, "CO"),
            (2, 51, False, "CA"),
            (3, 28, True, None),
            (4, 45, False, "UT"),
            (5, 62, False, "UT"),
            (6, 19, True, "CO"),
        ],
        "visits": [
            (*keys, parse_ts(start), parse_ts(end), loaded_at)
            for *keys, start, end in visits
        ],
        "purchases": [
            (*keys, parse_ts(day), product, loaded_at)
            for *keys, day, product in purchases
        ],
    }


def make_edge_case_season(seed: int = 0) -> dict[str, list[tuple]]:
    """Build a season with nulls, ties, duplicates, conflicts and a third of its rows on hot keys."""
    rng = random.Random(seed)
    states = [
        "CO",
        "CO",
        "UT",
        "co",
        "CO ",
        "",
        None,
        "Île",
        "雪",
        "\U0001f3d4",
        "Ａ",
        "UT+",
    ]
    products = [
        "Rental",
        "rental",
        "LESSON",
        "Lesson",
        "Rental ",
        "Rentals",
        "Rentál",
        "",
        None,
    ]

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def random_customer_key():
        return (
            HOUSE_ACCOUNT_KEY
            if rng.random() < 0.34
            else maybe_null(rng.randint(-2, 64))
        )

    def random_event_time():
        if rng.random() < 0.03:
            return rng.choice([datetime(1970, 1, 1), datetime(2099, 12, 31)])
        if rng.random() < 0.1:
            return datetime(
                2024, 3, 10, 2, 30
            )  # Falls in the session time zone's DST gap.
        return datetime(2023, 11, 10) + timedelta(
            rng.randint(0, 180), hours=rng.choice([0, 9, 23])
        )

    def random_load_time():
        return datetime(2023, 12, 2) + timedelta(
            15 * rng.randint(0, 11), hours=rng.choice([0, 3])
        )

    def add_redelivered_rows(rows):
        return rows + [
            (*row[:-1], random_load_time())
            for row in rng.choices(rows, k=len(rows) // 8)
        ]

    def make_visit():
        start = random_event_time()
        end = start + timedelta(hours=rng.choice([-50, 0, 2, 30, 100]))
        keys = (
            maybe_null(rng.randint(1, 200)),
            maybe_null(rng.randint(1, 7)),
            random_customer_key(),
        )
        return (*keys, maybe_null(start), maybe_null(end), random_load_time())

    def make_purchase(key):
        visit_key, _, customer_key, *_ = rng.choice(visits)
        foreign_keys = (
            (500, HOUSE_ACCOUNT_KEY)
            if key % 3 == 0
            else (maybe_null(visit_key), maybe_null(customer_key))
        )
        return (
            maybe_null(key),
            *foreign_keys,
            maybe_null(random_event_time()),
            rng.choice(products),
            random_load_time(),
        )

    def make_guest(key):
        age = maybe_null(rng.choice([-1, 0, 19, 34, 35, 71, 999]))
        return (key, age, maybe_null(rng.random() < 0.6), rng.choice(states))

    guests = [make_guest(key) for key in [*range(-2, 60), None, None, 3, 4, *[5] * 30]]
    guests += [
        *guests[:4],
        (HOUSE_ACCOUNT_KEY, 0, True, "CO"),
        (70, 40, False, "UT"),
        (71, 40, None, "NV"),
    ]
    visits = add_redelivered_rows([make_visit() for _ in range(300)])
    duplicated_visit = (
        400,
        1,
        HOUSE_ACCOUNT_KEY,
        datetime(2024, 1, 6),
        datetime(2024, 1, 7),
    )
    visits += [(*duplicated_visit, random_load_time()) for _ in range(90)]
    visits += [
        (
            500,
            2,
            HOUSE_ACCOUNT_KEY,
            random_event_time(),
            random_event_time(),
            random_load_time(),
        ),
        (None, 2, 71, None, None, random_load_time()),
    ]
    run_times = [datetime(2024, month, 10, 2, 30, 0, 123_456) for month in (1, 2, 3)]
    scores = [
        (
            random_customer_key() or 0,
            run_time,
            rng.choice([0.0, 0.3, 0.5, 1.0, rng.random(), rng.random()]),
            threshold,
        )
        for run_time in run_times
        for threshold in rng.choices([0.3, 0.5], k=120)
    ]
    scores += [
        (HOUSE_ACCOUNT_KEY, datetime(2023, 12, 1), 0.2, 0.3),
        (70, datetime(2023, 12, 2), 0.2, 0.3),
    ]
    return {
        "resorts": [
            (1, "Alder", "CO"),
            (1, "Alder", "CO"),
            (2, "Birch", "UT"),
            (3, None, "co"),
            (4, "Cedar", None),
            (5, "Larch", "CO"),
            (5, "Larch East", "UT"),
            (6, "", ""),
            (None, "Nowhere", "CO"),
        ],
        "guests": guests,
        "visits": visits,
        "purchases": add_redelivered_rows([make_purchase(key) for key in range(450)]),
        "score_history": scores + scores[:20],
        "model_registry": _make_registry_rows(rng),
        "export_lines": [
            (name, line_number, name.split("_")[0], line)
            for name, lines in EDGE_CASE_FILES.items()
            for line_number, line in enumerate(lines, start=1)
        ],
    }


def make_random_model(rng: random.Random, trees: int, inputs=NUMERIC_FEATURES) -> dict:
    """Build a random tree ensemble in the stored model format.

    Leaf values sum without floating-point error, and the second tree is a single leaf.
    """

    def build_subtree(nodes: list[dict], depth: int) -> int:
        node_index, node = len(nodes), {}
        nodes.append(node)
        if depth == 0:
            node["leaf"] = rng.randint(-64, 64) / 128
            return node_index
        if rng.random() < 0.2:
            node.update(
                feature="guest_state", equals=rng.choice(["CO", "UT", "", "雪"])
            )
        else:
            node.update(
                feature=rng.choice(inputs), cut=rng.choice([0, 0.5, 1, 2, 3.5, 34])
            )
        node["right"] = build_subtree(nodes, rng.randrange(depth))
        node["left"] = build_subtree(nodes, depth - 1)
        return node_index

    ensemble = [[] for _ in range(trees)]
    for index, nodes in enumerate(ensemble):
        build_subtree(nodes, 0 if index == 1 else 4)
    fill_values = {name: rng.choice([0, 1, 2.5, 34]) for name in inputs} | {
        "guest_state": "CO"
    }
    return {"fill": fill_values, "base": 0.25, "trees": ensemble}


def _make_registry_rows(rng: random.Random) -> list[tuple]:
    metrics = (
        '{"churn_recall": 1, "roc_auc": 0.75, "confusion_matrix": [[4, 1], [3, 8]]}'
    )
    runs = [
        (
            "b_1",
            "b",
            datetime(2024, 10, 1),
            0.5,
            0.7,
            metrics,
            '{"max_depth": 3, "learning_r',
        ),
        ("b_1", "b", datetime(2024, 10, 1, 0, 0, 0, 5), 0.4, 0.6, "not json", "{}"),
        ("z_2", "z", datetime(2024, 11, 1), 0.45, 0.1, metrics, '{"n_estimators": 6}'),
        (
            "a_2",
            "a",
            datetime(2024, 11, 1),
            0.3,
            0.9,
            '{"confusion_matrix": [[1]]}',
            "[]",
        ),
    ]
    return [
        (*run, json.dumps(make_random_model(rng, trees=6)).encode()) for run in runs
    ]


# Deliberately malformed files that exercise every ingestion rule.
EDGE_CASE_FILES = {
    "resorts_1.txt": [
        '"STATE",resort,Resort Key,Note\r',
        'CO,"Alder, ""Upper"" Side",1,\r',
        " ut , Crête ,+2.0,x",
        '"","",3,',
        "",
        "\r",
        'CO,"Open,4,\r',
        "CO,Short,5",
        "CO,Long,6,,",
        "CO,Fraction,7.5,",
        "End of report",
    ],
    "guests_1.txt": [
        "Customer Key,Age,RenewalInSubsequentSeason,State\r",
        "1,41.0,YES,CO\r",
        " 2 , -1 , f ,ut \r",
        "2,,,\r",
        "Customer Key,Age,RenewalInSubsequentSeason,State\r",
        "3,2147483648,1,CO\r",
        "4,30,maybe,CO\r",
        "9223372036854775808,30,1,CO\r",
        "5,1e2,1,CO\r",
    ],
    "guests_2.txt": ["Customer Key,Age,State"],
    "visits_1.txt": [
        "visit end date,visit start date,customer key,resort key,visit key",
        "2024-01-07,2024-01-05T08:30:00,1,1,101",
        "2024-01-07,2024-01-05T08:30:00,1,1,101",
        " 2024-03-10 02:30:00 ,2024-03-10,2,2,102",
        ",,2,3,",
        "2024-02-30,2024-02-28,1,1,103",
        "2024-1-7,2024-01-05,1,1,104",
        "2024-01-07 10:00,2024-01-05,1,1,105",
        "2024-01-07 25:00:00,2024-01-05,1,1,106",
    ],
    "visits_2.txt": [
        "Visit Key,Resort Key,Customer Key,Visit Start Date",
        "107,1,1,2024-01-05",
        '"',
    ],
    "visits_3.txt": [
        "",
        "Visit Key,Resort Key,Customer Key,Visit Start Date,Visit End Date",
    ],
    "purchases_1.txt": [
        "Purchase Key,Visit Key,Customer Key,Purchase Date,Purchase Product\r",
        '1,101,1,2024-01-05,"Rental"\r',
        "2,101,1,2024-01-05, rental\r",
        '3,101,2,,"' + 'wax, ""fast"" ' * 2_000 + '"\r',
        "4,101,2,2024-01-05,les\rson\r\r",
        '5,101,2,2024-01-05,"Poles"48\r',
    ],
    "purchases_2.txt": [
        "Purchase Key,Visit Key,Customer Key,Purchase Date,Purchase Product"
    ],
    "lifts_1.txt": ["Lift Key", "1"],
}


def write_files(folder: Path, files: dict[str, list[str]]) -> str:
    """Write raw files into one subfolder per feed, taking the feed from the file name prefix."""
    for name, lines in files.items():
        path = folder / name.split("_")[0] / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(folder)
