"""Command-line interface with one subcommand per job, all sharing a warehouse directory."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonkeep.errors import SeasonkeepError
from seasonkeep.jobs import build, checks, publish, refresh, repair, train, workflow
from seasonkeep.models.comparison import registry_history
from seasonkeep.models.tuning import FULL_SEARCH, QUICK_SEARCH, SearchBudget, tune
from seasonkeep.operators import profiles
from seasonkeep.operators.splits import stratified_split
from seasonkeep.plans.catalog import build_query_catalog
from seasonkeep.session import get_session
from seasonkeep.sources.feeds import Feed, written_with
from seasonkeep.sources.inputs import SEASON_TABLES, Season, read_season
from seasonkeep.sources.registry import Registry
from seasonkeep.sources.warehouse import Warehouse, publish_view
from seasonkeep.streaming.catalog import STREAMS, StreamInputs

log = logging.getLogger("seasonkeep")

Options = argparse.Namespace

PROFILES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "nulls": profiles.null_profile,
    "labels": profiles.label_balance,
    "states": lambda features: profiles.profile_categories(features, "guest_state"),
    "numeric": profiles.numeric_profile,
    "outliers": profiles.outlier_values,
}


def _build(warehouse: Warehouse, options: Options) -> None:
    """Load the typed tables and store the customer features."""
    workflow.build_stage(
        warehouse,
        _resolve_source(warehouse, options),
        options.strict,
        _feeds_from_options(options),
    )


def _test(warehouse: Warehouse, options: Options) -> None:
    """Check the not-null and uniqueness constraints; fail on any violation."""
    checks.enforce_constraints(warehouse.season())


def _audit(warehouse: Warehouse, options: Options) -> None:
    """Audit the feature table, show any issues, and fail if a quality gate fails."""
    findings = checks.audit_warehouse(warehouse)
    issues_df = findings.filter("status != 'pass'").orderBy("status", "step", "subject")
    issues_df.show(options.rows, truncate=60)
    checks.require_no_failures(findings)


def _profile(warehouse: Warehouse, options: Options) -> DataFrame:
    """Show the selected data profile of the feature table."""
    return PROFILES[options.profile](warehouse.features().read())


def _preview(warehouse: Warehouse, options: Options) -> DataFrame:
    """Show the first rows of a stored table."""
    return profiles.preview(
        warehouse.read(options.table), options.rows, options.order_by
    )


def _repair(warehouse: Warehouse, options: Options) -> DataFrame:
    """Deduplicate the input tables by key, quarantine rejected rows, and build the features."""
    report_df = repair.repair_tables(
        warehouse, read_season(warehouse.spark, options.tables)
    )
    warehouse.features().replace(build.publish_views(warehouse.season()))
    totals = report_df.groupBy("table_name", "outcome").agg(
        F.sum("row_count").alias("row_count")
    )
    return totals.orderBy("table_name", "outcome")


def _trials(warehouse: Warehouse, options: Options) -> DataFrame:
    """Tune hyperparameters on the stored features and list the trials; no model is registered."""
    table = warehouse.table("tuning_trials")
    search = tune(
        stratified_split(warehouse.features().read()), _search_budget(options)
    )
    table.replace(search.report(warehouse.spark))
    return table.read().orderBy("trial")


def _retrain(warehouse: Warehouse, options: Options) -> DataFrame:
    """Retrain the live model with the same hyperparameters and promote it if it scores better."""
    features = warehouse.features().read()
    comparison_df = train.retrain_and_promote(
        Registry(warehouse), features, options.time
    )
    return comparison_df.select("old_f2", "new_f2", "promoted", "model_id").distinct()


def _publish(warehouse: Warehouse, options: Options) -> None:
    """Write features, predictions and a customer report as plain Parquet for other tools."""
    features = warehouse.features().read()
    registry = Registry(warehouse).rows()
    publish.publish_reporting_tables(features, registry, options.folder, options.time)


def _train(warehouse: Warehouse, options: Options) -> None:
    """Tune boosted trees and register the best model."""
    workflow.train_stage(warehouse, options.time, options.name, _search_budget(options))


def _retune(warehouse: Warehouse, options: Options) -> None:
    """Re-register the live model with its decision threshold tuned on the current labels."""
    train.register_retuned(
        Registry(warehouse), warehouse.features().read(), options.time
    )


def _evaluate(warehouse: Warehouse, options: Options) -> DataFrame:
    """Evaluate the live model and store its metrics."""
    return workflow.evaluate_stage(warehouse)


def _score(warehouse: Warehouse, options: Options) -> None:
    """Overwrite the predictions table with scores from the live model."""
    workflow.score_stage(warehouse, options.time)


def _run(warehouse: Warehouse, options: Options) -> None:
    """Build, train, evaluate and score; rerun with the same --time to resume."""
    source = _resolve_source(warehouse, options)
    budget = _search_budget(options)
    feeds = _feeds_from_options(options)
    workflow.run(
        warehouse, source, options.time, options.name, budget, options.strict, feeds
    )


def _models(warehouse: Warehouse, options: Options) -> DataFrame:
    """List the registered models."""
    return registry_history(Registry(warehouse).rows())


def _sql(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run SQL over the feature views and all stored tables."""
    table_names = warehouse.names()
    if set(SEASON_TABLES) <= set(table_names):
        build.publish_views(warehouse.season())
    for name in table_names:
        publish_view(warehouse.read(name), name)
    return warehouse.spark.sql(options.query)


def _refresh(warehouse: Warehouse, options: Options) -> None:
    """Incrementally refresh the feature table with data loaded since the given time."""
    refresh.refresh_features(
        warehouse, read_season(warehouse.spark, options.tables), options.since
    )


def _snapshots(warehouse: Warehouse, options: Options) -> None:
    """Rebuild the feature snapshots for the given dates."""
    refresh.store_snapshots(
        warehouse, read_season(warehouse.spark, options.tables), options.dates
    )


def _stream(warehouse: Warehouse, options: Options) -> None:
    """Update a streaming table with new data from the landing directory."""
    STREAMS[options.stream](StreamInputs(warehouse, options.landing, options.ended))


def _query(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run a predefined query on a directory of input tables and store it as <query>_result."""
    table = warehouse.table(f"{options.query}_result")
    table.replace(
        build_query_catalog(options.quick)[options.query](
            warehouse.spark, options.tables
        )
    )
    return table.read()


def _resolve_source(warehouse: Warehouse, options: Options) -> str | Season:
    return options.files or read_season(warehouse.spark, options.tables)


def _feeds_from_options(options: Options) -> dict[str, Feed]:
    return written_with(options.separator, options.time_pattern)


def _search_budget(options: Options) -> SearchBudget:
    budget = QUICK_SEARCH if options.quick else FULL_SEARCH
    return replace(budget, trials=options.trials or budget.trials)


def _positive_int(text: str) -> int:
    if not text.isdigit() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a whole number from 1")
    return int(text)


def _parser() -> argparse.ArgumentParser:
    source_parser = argparse.ArgumentParser(add_help=False)
    source_group = source_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--files", help="folder with resorts/, guests/, visits/ and purchases/"
    )
    source_group.add_argument(
        "--tables", help="folder with the same four as <name>.parquet"
    )
    source_parser.add_argument(
        "--strict", action="store_true", help="fail on any malformed line"
    )
    source_parser.add_argument(
        "--separator", default=",", help="the character between a file's fields"
    )
    source_parser.add_argument(
        "--time-pattern", help="how files write times, if not as ISO 8601"
    )

    time_parser = argparse.ArgumentParser(add_help=False)
    now = datetime.now().replace(microsecond=0)
    time_parser.add_argument(
        "--time", type=datetime.fromisoformat, default=now, help="time of the run"
    )

    search_parser = argparse.ArgumentParser(add_help=False)
    search_parser.add_argument(
        "--name", default=train.MODEL_NAME, help="the model's family"
    )
    search_parser.add_argument(
        "--trials", type=_positive_int, help="how many settings to try"
    )
    search_parser.add_argument(
        "--quick", action="store_true", help="a few trials of small models"
    )

    tables_parser = argparse.ArgumentParser(add_help=False)
    tables_parser.add_argument(
        "--tables", required=True, help="folder with the inputs as <name>.parquet"
    )

    parser = argparse.ArgumentParser(
        prog="seasonkeep", description="Season-pass retention jobs."
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder that holds the stored tables"
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=job.__doc__, parents=parents)
        subparser.set_defaults(job=job)
        return subparser

    add_command("build", _build, source_parser)
    add_command("test", _test)
    add_command("repair", _repair, tables_parser)
    add_command("audit", _audit)
    add_command("profile", _profile).add_argument("profile", choices=PROFILES)
    preview_parser = add_command("preview", _preview)
    preview_parser.add_argument("table")
    preview_parser.add_argument(
        "--order-by", nargs="+", default=(), help="columns to sort by"
    )
    add_command("trials", _trials, search_parser)
    add_command("train", _train, time_parser, search_parser)
    add_command("retrain", _retrain, time_parser)
    add_command("retune", _retune, time_parser)
    add_command("evaluate", _evaluate)
    add_command("score", _score, time_parser)
    add_command("publish", _publish, time_parser).add_argument(
        "folder", help="where the three tables go"
    )
    add_command("run", _run, source_parser, time_parser, search_parser)
    add_command("models", _models)
    add_command("sql", _sql).add_argument("query", help="a Spark SQL query")
    query_parser = add_command("query", _query, tables_parser)
    query_parser.add_argument("query", choices=sorted(build_query_catalog()))
    query_parser.add_argument(
        "--quick", action="store_true", help="fit only small models"
    )
    add_command("refresh", _refresh, tables_parser).add_argument(
        "since", type=datetime.fromisoformat
    )
    add_command("snapshots", _snapshots, tables_parser).add_argument(
        "dates", type=date.fromisoformat, nargs="+"
    )
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument(
        "--landing", required=True, help="folder with one subfolder per input"
    )
    stream_parser.add_argument(
        "--ended", action="store_true", help="no more loads will come"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = options.job(Warehouse.open(get_session(), options.warehouse), options)
    except (SeasonkeepError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    if result is not None:
        result.show(options.rows, truncate=False)
    return 0
