"""Orchestrate the build, train, evaluate and score stages.

Stages share state only through the warehouse, so each can also run in a separate process.
"""

import logging
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from seasonkeep.jobs import apply, build, train
from seasonkeep.models.tuning import FULL_SEARCH, SearchBudget
from seasonkeep.sources import filesystem
from seasonkeep.sources.feeds import FEEDS, Feed
from seasonkeep.sources.inputs import Season
from seasonkeep.sources.registry import Registry, model_id
from seasonkeep.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def build_stage(
    warehouse: Warehouse,
    source: str | Season,
    strict: bool = False,
    feeds: Mapping[str, Feed] = FEEDS,
) -> None:
    """Build the typed tables and views, and materialize the features for downstream stages."""
    warehouse.features().replace(build.build(warehouse, source, strict, feeds))


def train_stage(
    warehouse: Warehouse,
    run_time: datetime,
    model_name: str = train.MODEL_NAME,
    budget: SearchBudget = FULL_SEARCH,
) -> None:
    """Train on the stored features and register the model."""
    train.train_and_register(
        Registry(warehouse), warehouse.features().read(), run_time, model_name, budget
    )


def evaluate_stage(warehouse: Warehouse, run_id: str | None = None) -> DataFrame:
    """Evaluate model ``run_id`` (default: the live model) on the stored features."""
    return apply.evaluate_latest(
        warehouse, warehouse.features().read(), _select_models(warehouse, run_id)
    )


def score_stage(
    warehouse: Warehouse, run_time: datetime, run_id: str | None = None
) -> DataFrame:
    """Score the stored features with model ``run_id`` (default: the live model)."""
    features = warehouse.features().read()
    return apply.score_customers(
        warehouse, features, _select_models(warehouse, run_id), run_time
    )


def _select_models(warehouse: Warehouse, run_id: str | None) -> DataFrame:
    registry = Registry(warehouse)
    return registry.run(run_id) if run_id else registry.rows()


def run(
    warehouse: Warehouse,
    source: str | Season,
    run_time: datetime,
    model_name: str = train.MODEL_NAME,
    budget: SearchBudget = FULL_SEARCH,
    strict: bool = False,
    feeds: Mapping[str, Feed] = FEEDS,
) -> DataFrame:
    """Run all four stages and return the stored predictions.

    ``model_name`` and ``run_time`` identify the run. A rerun with the same values skips completed
    stages, so the model is registered only once. Evaluation and scoring use this run's model,
    even if the registry has a newer one.
    """
    run_id = model_id(model_name, run_time)
    progress_dir = warehouse.progress_folder(run_id)

    def run_once(stage: str, stage_fn: Callable[[], object]) -> bool:
        marker_path = f"{progress_dir}/{stage}.done"
        if filesystem.exists(warehouse.spark, marker_path):
            log.info("%s: %s has finished before", run_id, stage)
            return False
        log.info("%s: starting %s", run_id, stage)
        stage_fn()
        filesystem.touch(warehouse.spark, marker_path)
        return True

    if not run_once("build", lambda: build_stage(warehouse, source, strict, feeds)):
        build.publish_views(
            warehouse.season()
        )  # Views are session-scoped, so recreate them.
    # The registry row is the completion marker, so a crash cannot leave a registered model unmarked.
    if run_id not in Registry(warehouse):
        train_stage(warehouse, run_time, model_name, budget)
    run_once("evaluate", lambda: evaluate_stage(warehouse, run_id))
    run_once("score", lambda: score_stage(warehouse, run_time, run_id))
    return apply.predictions_table(warehouse).read()
