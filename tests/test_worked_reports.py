"""Report tests on a synthetic season small enough to calculate every expected row by hand."""

import json
import math
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from seasonkeep.plans import features, files, monitoring, quality, usage
from tests.seasons import make_arrow_table, write_tables


def jan(day: int, hour: int = 0) -> datetime:
    """Return a timestamp in January 2024. The 6th and 7th fall on a weekend."""
    return datetime(2024, 1, day, hour)


LOAD = datetime(2024, 1, 20)
LATER = datetime(2024, 2, 20)
FIRST = datetime(2024, 2, 1)
SECOND = datetime(2024, 3, 1)


def make_stump(feature: str, threshold: float, left: float, right: float) -> list[dict]:
    return [
        {"feature": feature, "cut": threshold, "left": 1, "right": 2},
        {"leaf": left},
        {"leaf": right},
    ]


def make_model_blob(*trees: list[dict]) -> bytes:
    fill_values = {"age": 50, "total_trips": 1, "total_lessons": 0, "guest_state": "CO"}
    return json.dumps({"fill": fill_values, "base": 0, "trees": trees}).encode()


def margin_to_churn_probability(margin: float) -> float:
    return 1 / (1 + math.exp(margin))


# Feature rows: customer 1 has four trips, customer 2 (duplicated) has one, and customer 3 has two.
# The live model predicts margins of 2, -1 and 0, respectively.
SEASON = {
    "resorts": [(1, "Alder", "CO"), (1, "Alder", "CO"), (2, "Birch", "UT")],
    "guests": [
        (1, 34, True, "CO"),
        (2, -1, False, "UT"),
        (2, -1, False, "UT"),
        (3, None, None, None),
        (4, 45, True, "CO"),
        (5, 60, False, "CO"),
        (None, 20, True, "CO"),
    ],
    "visits": [
        (11, 1, 1, jan(5, 23), jan(8, 1), LOAD),
        (11, 1, 1, jan(5, 23), jan(8, 1), LATER),
        (12, 2, 1, jan(6), jan(6), LOAD),
        (13, 1, 1, jan(8, 9), jan(9), LOAD),
        (14, 2, 1, jan(10), jan(10), LATER),
        (21, 1, 2, jan(7), jan(8), LOAD),
        (31, 2, 3, jan(9), jan(7), LATER),
        (31, 2, 3, None, None, LATER),
        (51, 9, 5, jan(6), jan(6), LOAD),
        (None, 1, 8, jan(8), jan(8), LOAD),
        (None, None, None, jan(8), jan(8), LOAD),
    ],
    "purchases": [
        (1, 11, 1, jan(6), "RENTAL", LOAD),
        (2, 11, 1, jan(6), "rental", LOAD),
        (3, 12, 1, jan(6), "Lesson", LOAD),
        (3, 12, 1, jan(6), "Lesson", LOAD),
        (4, 21, 2, jan(7), "Rental ", LOAD),
        (5, 21, 5, jan(7), "Rental", LOAD),
        (6, None, 7, jan(7), None, LOAD),
    ],
    # First run, by descending churn score: two churners at 1, a churner and a renewer at 0.5
    # (the threshold), and a renewer at 0.1.
    "score_history": [
        (2, FIRST, 1.0, 0.5),
        (5, FIRST, 0.5, 0.5),
        (1, FIRST, 0.5, 0.5),
        (4, FIRST, 0.1, 0.5),
        (1, SECOND, 0.2, 0.4),
        (1, SECOND, 0.4, 0.4),
        (4, SECOND, 0.4, 0.4),
        (3, SECOND, 0.9, 0.4),
        (8, SECOND, 0.1, 0.4),
    ],
    "model_registry": [
        (
            "z_old",
            "z",
            FIRST,
            0.6,
            0.75,
            '{"roc_auc": 0.7, "confusion_matrix": [[4, 1], [3, 8]]}',
            "not json",
            make_model_blob(make_stump("age", 0, 1, -1)),
        ),
        (
            "a_live",
            "a",
            SECOND,
            0.5,
            0.5,
            "{}",
            '{"n_estimators": 2, "max_depth": 1}',
            make_model_blob(
                make_stump("age", 34, 0, 1), make_stump("total_trips", 2, -1, 2)
            ),
        ),
    ],
    "export_lines": [
        (name, line_number, "resorts", line)
        for name, lines in {
            "mixed": [
                "Resort Key,Resort,State",
                "1,a,CO",
                "\r",
                '2,"b,CO',
                "x,c,CO",
                "3,d",
            ],
            "narrow": ["Resort Key,Resort", "1,a"],
            "bare": ["state,resort,resort key"],
        }.items()
        for line_number, line in enumerate(lines, start=1)
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("reports"), **SEASON)


def count_rounded_rows(rows) -> Counter:
    return Counter(
        tuple(round(x, 9) if isinstance(x, float) else x for x in row) for row in rows
    )


def test_renewal_by_segment_needs_no_purchases_and_separates_subtotals_from_nulls(
    spark, tmp_path
):
    for name in ("guests", "visits", "resorts"):
        pq.write_table(
            make_arrow_table(name, SEASON[name]), tmp_path / f"{name}.parquet"
        )
    rows = usage.renewal_by_segment(spark, str(tmp_path)).collect()
    assert len(rows) == 6 * 3 + 2 + 1
    assert {row for row in rows if row.subtotal_code in (0, 6, 7)} == {
        (0, "CO", 30, 0, 1, 1, 1, 1),
        (0, "UT", -10, 1, 2, 2, 0, 0),
        (0, None, None, 0, 1, 0, 0, None),
        (6, None, None, 0, 2, 1, 1, 1),
        (6, None, None, 1, 2, 2, 0, 0),
        (7, None, None, None, 4, 3, 1, 1 / 3),
    }


def test_score_drift(spark, data_dir):
    current_shares = [(count + 0.5) / 10 for count in (0, 1, 1, 0, 2, 0, 0, 0, 0, 1)]
    previous_shares = [(count + 0.5) / 9 for count in (0, 1, 0, 0, 0, 2, 0, 0, 0, 1)]
    psi = sum(
        (a - b) * math.log(a / b) for a, b in zip(current_shares, previous_shares)
    )
    drift = monitoring.score_drift(spark, data_dir).collect()
    assert count_rounded_rows(drift) == count_rounded_rows(
        [(SECOND, FIRST, psi, 2.0 / 5, 2.1 / 4)]
    )


def test_input_drift_for_empty_partial_and_complete_snapshots(spark, data_dir):
    empty_date, partial_date, complete_date = (
        date(2024, month, 1) for month in (1, 2, 3)
    )
    rows = quality.input_drift(
        spark, data_dir, [empty_date, partial_date, complete_date]
    ).collect()
    metrics = {row[:2]: row[2:] for row in rows}
    assert len(rows) == len(metrics) == 3 * 25
    assert {row.distance for row in rows if row.as_of == complete_date} == {0}
    assert metrics[empty_date, "age"] == (None, 1 / 4, None)
    assert metrics[partial_date, "guest_state"] == (0, 1 / 4, 0)
    # Trip counts are 1, 1 and 3 as of 1 February, and 1, 1, 2 and 4 in the complete snapshot.
    assert metrics[partial_date, "total_trips"] == (0, 0, 1 - 3 / 4)
