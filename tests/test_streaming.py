"""Streaming results match batch results, even after a failure between a write and its checkpoint."""

import os
import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from seasonkeep.plans import features_sql, monitoring_sql, scoring_sql
from seasonkeep.session import session_settings
from seasonkeep.sources import filesystem
from seasonkeep.sources.inputs import read_table, read_trip_tables
from seasonkeep.sources.tables import Table
from seasonkeep.streaming import files, matching, purchases, scores, visits
from seasonkeep.streaming.landing import LandingZone
from seasonkeep.streaming.trip_history import TripHistory
from tests.compare import assert_same_rows, physical_plan, run_sql
from tests.seasons import (
    make_arrow_table,
    make_edge_case_season,
    make_example_season,
    write_tables,
)

SEASON = make_edge_case_season()


class Deliveries(LandingZone):
    """A landing zone that receives one table of the edge-case season in two batches."""

    @classmethod
    def of(cls, parent: Path, table_name: str) -> "Deliveries":
        (parent / table_name).mkdir()
        return cls(str(parent / table_name))

    def deliver(self, batch_id: int, in_load_order: bool = False) -> None:
        table_name = Path(self.folder).name
        rows = random.Random(1).sample(SEASON[table_name], len(SEASON[table_name]))
        if in_load_order:
            rows.sort(key=lambda row: row[-1])
        rows = rows[len(rows) // 2 :] if batch_id else rows[: len(rows) // 2]
        pq.write_table(
            make_arrow_table(table_name, rows), f"{self.folder}/{batch_id}.parquet"
        )


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def standing(spark, odd_dir):
    return read_table(spark, odd_dir, "guests"), read_table(spark, odd_dir, "resorts")


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Run a job on the first batch, inject a failure after a write in the second, and restart."""

    def run(job, *deliver_fns):
        original_touch = filesystem.touch

        def touch_then_fail(spark, path):
            original_touch(spark, path)
            raise OSError("stopped")

        for deliver in deliver_fns:
            deliver(0)
        job()
        for deliver in deliver_fns:
            deliver(1)
        with monkeypatch.context() as patch:
            patch.setattr(filesystem, "touch", touch_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped"):
                job()
        return job()

    return run


@pytest.fixture
def landed_rows_read(monkeypatch):
    """Return a function that totals streaming input rows, including repeated scans of a batch."""
    queries = []
    original_start = DataStreamWriter.start

    def start_and_record(writer):
        queries.append(original_start(writer))
        return queries[-1]

    monkeypatch.setattr(DataStreamWriter, "start", start_and_record)
    return lambda: sum(
        batch.numInputRows for query in queries for batch in query.recentProgress
    )


def test_distinct_trips(
    warehouse, tmp_path, odd_dir, standing, as_if_large, run_with_a_stop
):
    landing = Deliveries.of(tmp_path, "visits")
    result_df = run_with_a_stop(
        lambda: visits.stream_distinct_trips(warehouse, landing, *standing),
        landing.deliver,
    )
    assert_same_rows(result_df, run_sql(odd_dir, features_sql.DISTINCT_TRIPS_SQL))


def test_customer_trips(warehouse, tmp_path, odd_dir, standing, run_with_a_stop):
    landing = Deliveries.of(tmp_path, "visits")
    result_df = run_with_a_stop(
        lambda: visits.stream_customer_trips(warehouse, landing, *standing),
        landing.deliver,
    )
    assert_same_rows(result_df, run_sql(odd_dir, features_sql.CUSTOMER_TRIPS_SQL))


def test_customer_trips_with_split_hot_key(
    warehouse, tmp_path, odd_dir, standing, as_if_large
):
    landing = Deliveries.of(tmp_path, "visits")
    for batch_id in (0, 1):
        landing.deliver(batch_id)
        result_df = visits.stream_customer_trips(warehouse, landing, *standing)
    assert_same_rows(result_df, run_sql(odd_dir, features_sql.CUSTOMER_TRIPS_SQL))


def test_trips_read_each_batch_once(
    warehouse, tmp_path, odd_dir, standing, landed_rows_read
):
    landing = Deliveries.of(tmp_path, "visits")
    rows = SEASON["visits"]
    # Cover an empty batch, null keys and timestamps, late visits, and a batch of only duplicates.
    batches = [
        [],
        [row for row in rows if None in row],
        [row for row in rows if None not in row],
    ]
    batches.append(rows[:40])
    for batch_id, batch in enumerate(batches):
        pq.write_table(
            make_arrow_table("visits", batch), f"{landing.folder}/{batch_id}.parquet"
        )
        result_df = visits.stream_customer_trips(warehouse, landing, *standing)
    assert_same_rows(result_df, run_sql(odd_dir, features_sql.CUSTOMER_TRIPS_SQL))
    assert landed_rows_read() == sum(map(len, batches))


def corrupt_files(paths):
    """Corrupt files on purpose, so that any job that still opens one of them fails."""
    paths = list(paths)
    assert paths
    for path in paths:
        original_stat = path.stat()
        path.write_bytes(b"spoiled for the test")
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_late_visit_skips_processed_files_and_other_partitions(
    spark, warehouse, tmp_path
):
    season = make_example_season()
    landing = Deliveries.of(tmp_path, "visits")
    late_row = (
        104,
        2,
        1,
        datetime(2024, 1, 14),
        datetime(2024, 1, 20),
        datetime(2024, 4, 1),
    )
    data_dir = write_tables(
        tmp_path / "all", **season | {"visits": [*season["visits"], late_row]}
    )
    guests, _, resorts = read_trip_tables(spark, data_dir)
    streams = {
        visits.stream_customer_trips: features_sql.CUSTOMER_TRIPS_SQL,
        visits.stream_distinct_trips: features_sql.DISTINCT_TRIPS_SQL,
    }

    pq.write_table(
        make_arrow_table("visits", season["visits"]), f"{landing.folder}/0.parquet"
    )
    for stream in streams:
        stream(warehouse, landing, guests, resorts)
    affected_partition = f"period={(late_row[3] - datetime(1970, 1, 1)).days // 7}"
    log_files = Path(warehouse.root).glob("_arrivals/*/*/*/*.parquet")
    corrupt_files(file for file in log_files if file.parent.name != affected_partition)
    corrupt_files(Path(landing.folder).iterdir())

    pq.write_table(
        make_arrow_table("visits", [late_row]), f"{landing.folder}/1.parquet"
    )
    for stream, sql in streams.items():
        assert_same_rows(
            stream(warehouse, landing, guests, resorts), run_sql(data_dir, sql)
        )


def test_matching_skips_batches_outside_join_window(warehouse, tmp_path):
    visit_zone = Deliveries.of(tmp_path, "visits")
    purchase_zone = Deliveries.of(tmp_path, "purchases")
    for key, month in enumerate([1, 5, 6]):
        day = datetime(2024, month, 1)
        rows = {
            "visits": (key, 1, 7, day, day, day),
            "purchases": (key, key, 7, day, "Food", day),
        }
        for name, row in rows.items():
            pq.write_table(
                make_arrow_table(name, [row]), tmp_path / name / f"{key}.parquet"
            )
        if month == 6:
            corrupt_files(Path(warehouse.root).glob("_arrivals/*/*batch-0/*/*.parquet"))
        matches_df = matching.stream_visit_purchases(
            warehouse, visit_zone, purchase_zone
        )
    assert [row.matched for row in matches_df.collect()] == [True] * 3


def test_customer_purchases(warehouse, tmp_path, odd_dir, run_with_a_stop):
    landing = Deliveries.of(tmp_path, "purchases")
    result_df = run_with_a_stop(
        lambda: purchases.stream_customer_purchases(warehouse, landing), landing.deliver
    )
    assert_same_rows(result_df, run_sql(odd_dir, features_sql.CUSTOMER_PURCHASES_SQL))


def test_current_scores(warehouse, tmp_path, odd_dir, run_with_a_stop):
    landing = Deliveries.of(tmp_path, "score_history")
    result_df = run_with_a_stop(
        lambda: scores.stream_current_scores(warehouse, landing), landing.deliver
    )
    assert_same_rows(result_df, run_sql(odd_dir, monitoring_sql.CURRENT_SCORES_SQL))


def test_rescoring(spark, warehouse, tmp_path, odd_dir, standing, run_with_a_stop):
    visit_zone = Deliveries.of(tmp_path, "visits")
    purchase_zone = Deliveries.of(tmp_path, "purchases")
    registry = read_table(spark, odd_dir, "model_registry")
    result_df = run_with_a_stop(
        lambda: scores.stream_rescore_customers(
            warehouse, visit_zone, purchase_zone, *standing, registry
        ),
        visit_zone.deliver,
        purchase_zone.deliver,
    )
    assert_same_rows(result_df, run_sql(odd_dir, scoring_sql.LIVE_SCORES_SQL))


def test_rescoring_handles_edge_cases_in_few_scans(
    spark, warehouse, tmp_path, landed_rows_read
):
    day = datetime(2024, 1, 5)
    season = make_example_season() | {"model_registry": SEASON["model_registry"]}
    season["guests"] += [season["guests"][0], (None, 30, True, "CO")]
    season["visits"] += [(700, 1, None, day, day, day), (701, None, 4, day, day, day)]
    early_rows = [*season["purchases"], (8, None, None, day, "Rental", day)]
    late_rows = [early_rows[0], early_rows[0], (9, None, 5, None, None, day)]
    data_dir = write_tables(
        tmp_path / "all", **season | {"purchases": early_rows + late_rows}
    )
    static_dfs = [
        read_table(spark, data_dir, x) for x in ("guests", "resorts", "model_registry")
    ]
    visit_zone = Deliveries.of(tmp_path, "visits")
    purchase_zone = Deliveries.of(tmp_path, "purchases")

    batches = [("purchases", early_rows), ("visits", season["visits"]), ("visits", [])]
    for batch_id, (name, rows) in enumerate([*batches, ("purchases", late_rows)]):
        pq.write_table(
            make_arrow_table(name, rows), tmp_path / name / f"{batch_id}.parquet"
        )
        result_df = scores.stream_rescore_customers(
            warehouse, visit_zone, purchase_zone, *static_dfs
        )
        if batch_id == 0:
            assert 0 < landed_rows_read() <= 2 * len(early_rows)

    assert_same_rows(result_df, run_sql(data_dir, scoring_sql.LIVE_SCORES_SQL))
    totals = warehouse.read("live_predictions_purchases").filter(
        "total_rentals + total_lessons > 0"
    )
    assert sorted(totals.collect()) == [(1, 4, 1), (2, 0, 1), (6, 1, 0)]


def test_daily_purchases(warehouse, tmp_path, run_with_a_stop):
    landing = Deliveries.of(tmp_path, "purchases")
    result_df = run_with_a_stop(
        lambda: purchases.stream_daily_purchases(warehouse, landing), landing.deliver
    )
    expected = Counter()
    for *_, sold_at, product, loaded_at in SEASON["purchases"]:
        if sold_at and (loaded_at.date() - sold_at.date()).days > 7:
            expected[sold_at.date(), "late_rows"] += 1
        elif sold_at:
            expected[sold_at.date(), "on_time_rows"] += 1
            expected[sold_at.date(), "rentals"] += str(product).lower() == "rental"
            expected[sold_at.date(), "lessons"] += str(product).lower() == "lesson"
    rows = result_df.collect()
    assert (
        Counter({(row[0], x): row[x] for row in rows for x in result_df.columns[1:]})
        == expected
    )
    late_df = warehouse.table("late_purchases").read()
    assert late_df.count() == sum(row.late_rows for row in rows)


def test_load_checks(warehouse, tmp_path, standing, run_with_a_stop):
    landing = Deliveries.of(tmp_path, "visits")
    result_df = run_with_a_stop(
        lambda: visits.stream_load_checks(warehouse, landing, *standing),
        lambda batch_id: landing.deliver(batch_id, in_load_order=True),
    )
    guests, resorts = [
        {row[0] for row in SEASON[name]} - {None} for name in ("guests", "resorts")
    ]
    expected, seen_keys = [], {None}
    for loaded_at in sorted({row[-1] for row in SEASON["visits"]}):
        keys, resort_keys, customer_keys, *_ = zip(
            *[row for row in SEASON["visits"] if row[-1] == loaded_at]
        )
        n_null = keys.count(None)
        n_new = len(set(keys) - seen_keys)
        orphan_counts = sum(x not in guests for x in customer_keys), sum(
            x not in resorts for x in resort_keys
        )
        expected.append(
            (
                loaded_at,
                len(keys),
                n_null,
                n_new,
                len(keys) - n_null - n_new,
                *orphan_counts,
            )
        )
        seen_keys.update(keys)
    assert sorted(result_df.collect()) == expected


def test_matching_purchases_to_visits(
    warehouse, tmp_path, as_if_large, run_with_a_stop
):
    visit_zone = Deliveries.of(tmp_path, "visits")
    purchase_zone = Deliveries.of(tmp_path, "purchases")
    interim_df = run_with_a_stop(
        lambda: matching.stream_visit_purchases(warehouse, visit_zone, purchase_zone),
        lambda batch_id: visit_zone.deliver(batch_id, in_load_order=True),
        lambda batch_id: purchase_zone.deliver(batch_id, in_load_order=True),
    )
    final_df = matching.stream_visit_purchases(
        warehouse, visit_zone, purchase_zone, ended=True
    )
    assert Counter(map(tuple, final_df.collect())) == brute_force_matches()
    assert interim_df.filter("matched").count() == final_df.filter("matched").count()
    assert (
        0
        < interim_df.filter("NOT matched").count()
        < final_df.filter("NOT matched").count()
    )


@pytest.mark.parametrize(
    "leader, follower", [("visits", "purchases"), ("purchases", "visits")]
)
def test_matching_when_one_stream_lags(warehouse, tmp_path, leader, follower):
    landings = {name: Deliveries.of(tmp_path, name) for name in (leader, follower)}
    for name, batch_id in [(leader, 0), (leader, 1), (follower, 0), (follower, 1)]:
        landings[name].deliver(batch_id, in_load_order=True)
        matching.stream_visit_purchases(warehouse, **landings)
    result_df = matching.stream_visit_purchases(warehouse, **landings, ended=True)
    assert Counter(map(tuple, result_df.collect())) == brute_force_matches()


@pytest.fixture
def appended_plans(monkeypatch):
    """Capture the physical plan of every DataFrame appended to a table."""
    plans, original_append = [], Table.append

    def record_and_append(table, df, tag):
        plans.append(physical_plan(df))
        original_append(table, df, tag)

    monkeypatch.setattr(Table, "append", record_and_append)
    return plans


def test_matching_reads_and_joins_once(
    warehouse, tmp_path, appended_plans, landed_rows_read
):
    visit_zone = Deliveries.of(tmp_path, "visits")
    purchase_zone = Deliveries.of(tmp_path, "purchases")
    day, window_end, too_late = [
        datetime(2024, 3, 10, 2, 30) + timedelta(n) for n in (0, 30, 31)
    ]
    purchase_keys = [(1, 10, 7), (1, 10, 7), (2, None, 7), (3, 10, None), (4, 11, 7)]
    batches = [
        ("visits", []),
        ("purchases", [(*keys, None, "Food", day) for keys in purchase_keys]),
        ("visits", [(10, None, 7, None, None, day), (None, 1, 7, day, day, day)]),
        ("visits", [(10, 2, 7, day, day, window_end), (11, 1, 7, day, day, too_late)]),
    ]
    emitted = []
    for batch_id, (name, rows) in enumerate(batches):
        pq.write_table(
            make_arrow_table(name, rows), tmp_path / name / f"{batch_id}.parquet"
        )
        result_df = matching.stream_visit_purchases(
            warehouse, visit_zone, purchase_zone
        )
        emitted.append(
            Counter(result_df.select("purchase_key", "matched", "resort_key").collect())
        )

    expired = {(key, False, None): 1 for key in (2, 3, 4)}
    first_matches = {(1, True, None): 2}
    assert emitted == [
        {},
        {},
        first_matches,
        first_matches | {(1, True, 2): 2} | expired,
    ]
    assert max(plan.count("Join") for plan in appended_plans) == 1
    assert landed_rows_read() == sum(len(rows) for _, rows in batches)


@pytest.mark.parametrize(
    "stays, sales, join", [(2, 300, "LeftOuter"), (300, 2, "Inner")]
)
def test_matching_handles_skewed_join_key_on_either_side(
    warehouse, tmp_path, as_if_large, appended_plans, stays, sales, join
):
    day = datetime(2024, 1, 5)
    batches = {
        "visits": [(10, 1, 7, day, day, day)] * stays,
        "purchases": [(key, 10, 7, day, "Food", day) for key in range(sales)],
    }
    batches["purchases"].append((-1, 10, 7, day, "Food", day - timedelta(31)))
    landings = {name: Deliveries.of(tmp_path, name) for name in batches}
    for name, rows in batches.items():
        pq.write_table(make_arrow_table(name, rows), tmp_path / name / "0.parquet")
    result_df = matching.stream_visit_purchases(warehouse, **landings)
    expected = {(key, True): stays for key in range(sales)} | {(-1, False): 1}
    assert Counter(result_df.select("purchase_key", "matched").collect()) == expected
    (plan,) = appended_plans
    assert join in plan
    assert ("_slice" in plan) == (sales > stays)


def brute_force_matches():
    """Compute the expected matches by comparing every purchase with every visit."""
    expected = Counter()
    for key, visit_key, customer, sold_at, _, loaded_at in SEASON["purchases"]:
        matches = [
            (True, resort, start)
            for other_key, resort, other_customer, start, _, other_loaded_at in SEASON[
                "visits"
            ]
            if None not in (visit_key, customer)
            and (visit_key, customer) == (other_key, other_customer)
            and abs(other_loaded_at - loaded_at) <= timedelta(30)
        ]
        for match in matches or [(False, None, None)]:
            expected[(key, customer, visit_key, sold_at, *match)] += 1
    return expected


def test_weekly_summaries_aggregate_in_one_shuffle(
    spark, warehouse, odd_dir, as_if_large
):
    guests, visits_df, resorts = read_trip_tables(spark, odd_dir)
    history = TripHistory(warehouse, "trips", guests, resorts)
    for half in (0, 1, 1):
        history.add(
            visits_df.filter(f"pmod(hash(visit_key, loaded_at), 2) = {half}"),
            f"half-{half}",
        )
    features_df = history.features_of(guests.select("customer_key"))
    # One shuffle for the summaries and one for the requested customer keys.
    assert physical_plan(features_df).count("Exchange") == 2
    assert_same_rows(features_df, run_sql(odd_dir, features_sql.CUSTOMER_TRIPS_SQL))
