"""Tests for jobs that affect downstream consumers: publishing, table repair and model promotion."""

import json
from datetime import datetime

import duckdb
import pytest

from seasonkeep.errors import RegistryError
from seasonkeep.jobs.apply import score_with_model
from seasonkeep.jobs.repair import repair_tables
from seasonkeep.models.ensemble import TreeEnsemble
from seasonkeep.plans import features, scoring
from seasonkeep.schemas import CUSTOMER_KEY, LABEL
from seasonkeep.sources import filesystem
from seasonkeep.sources.inputs import read_season
from seasonkeep.sources.registry import RegisteredModel, Registry
from tests.compare import assert_same_rows
from tests.seasons import make_edge_case_season, make_example_season, write_tables

NOW = datetime(2025, 1, 6, 9)


def test_external_readers_see_only_latest_successful_publish(
    spark, odd_dir, worked_dir, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "reports")
    registry = make_edge_case_season()["model_registry"]
    updated_dir = write_tables(
        tmp_path / "later", **make_example_season(), model_registry=registry
    )
    scoring.publish_reporting_tables(spark, odd_dir, output_dir=output_dir)

    def rename_then_interrupt(*args):
        monkeypatch.undo()
        filesystem.rename(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(filesystem, "rename", rename_then_interrupt)
    with pytest.raises(KeyboardInterrupt):
        scoring.publish_reporting_tables(spark, updated_dir, output_dir=output_dir)
    customers = scoring.publish_reporting_tables(
        spark, updated_dir, output_dir=output_dir
    )
    with pytest.raises(RegistryError):
        scoring.publish_reporting_tables(spark, worked_dir, output_dir=output_dir)

    assert sorted(row.customer_key for row in customers.collect()) == [1, 2, 3, 5]
    queries_by_table = {
        "features": features.read_features,
        "predictions": scoring.score_customers,
    }
    for name, query in queries_by_table.items():
        actual = duckdb.sql(f"FROM '{output_dir}/{name}/**/*.parquet'").to_arrow_table()
        assert_same_rows(actual, query(spark, updated_dir))


def test_repair_accounts_for_all_rows_and_is_idempotent(
    spark, odd_dir, warehouse, as_if_large
):
    season = read_season(spark, odd_dir)
    report = repair_tables(warehouse, season)
    row_counts = dict(report.groupBy("table_name").sum("row_count").collect())
    for name, table in season.tables().items():
        rejected_df = warehouse.read(f"{name}_rejected").drop("outcome")
        assert_same_rows(warehouse.read(name).union(rejected_df), table)
        assert row_counts[name] == table.count()
    rerun_report = repair_tables(warehouse, warehouse.season())
    assert_same_rows(rerun_report, report.filter("outcome = 'kept'"))


@pytest.fixture
def customers(spark):
    return spark.range(300).selectExpr(
        f"id AS {CUSTOMER_KEY}", "id % 10 AS x", f"x > 2 AS {LABEL}"
    )


def make_registry(warehouse, split_value, **settings):
    tree = [
        {"feature": "x", "cut": split_value, "left": 1, "right": 2},
        {"leaf": -1},
        {"leaf": 1},
    ]
    blob = TreeEnsemble({"x": 0}, 0, [tree]).to_blob()
    registry = Registry(warehouse)
    settings_json = json.dumps(settings)
    registry.append(
        RegisteredModel(
            "old", "m", datetime(2024, 1, 1), 0.5, 0, "{}", settings_json, blob
        )
    )
    return registry
