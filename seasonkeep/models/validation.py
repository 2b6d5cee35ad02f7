"""Model validation: cross-validation and backward feature elimination."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from seasonkeep.functions.sampling import SEED
from seasonkeep.models.boosting import TrainingSet, TreeSettings
from seasonkeep.models.ensemble import TreeEnsemble
from seasonkeep.models.scoring import renewal_probability_by_choice
from seasonkeep.models.tuning import holdout_results, training_set
from seasonkeep.operators.splits import FOLDS, stratified_folds
from seasonkeep.session import run_in_parallel
from seasonkeep.sources.inputs import create_dataframe
from seasonkeep.sources.scratch import materialize

_STEP_SCHEMA = """
    step int, input_count int, dropped_inputs array<string>, kept_inputs array<string>,
    threshold double, f2_score double, holds_up boolean, is_selected boolean
"""


def cross_validated_scores(
    features: DataFrame,
    settings: TreeSettings,
    num_folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Return the labelled customers with their ``fold`` and out-of-fold churn score.

    Fill values, categories and weights are refitted for each model on its training folds only.
    """
    customers = materialize(stratified_folds(features, num_folds, seed))

    def fit_fold_model(holdout_fold: int) -> TreeEnsemble:
        train_df = customers.filter(col("fold") != holdout_fold).drop("fold")
        return TrainingSet.prepare(train_df).fit(settings, seed).model

    models = run_in_parallel(
        features.sparkSession, fit_fold_model, range(1, num_folds + 1)
    )
    out_of_fold_renewal = renewal_probability_by_choice(models, col("fold") - 1)
    return customers.withColumn("predicted_churn", 1 - out_of_fold_renewal)


def eliminate_features(
    split_df: DataFrame,
    settings: TreeSettings,
    tolerance: float = 0.005,
    drop_share: float = 1 / 3,
    seed: int = SEED,
) -> DataFrame:
    """Run backward elimination while holdout F2 stays within ``tolerance`` of the best so far.

    Each step drops the least important ``drop_share`` of the features, plus any that the last fit
    did not use. Refitting lets one of two correlated features compensate for the other.

    Returns one row per fit, with ``kept_inputs`` in descending order of importance.
    ``is_selected`` marks the smallest feature set within tolerance.
    """
    if not 0 < drop_share < 1:
        raise ValueError("drop_share must lie between 0 and 1")
    train = training_set(split_df)
    inputs = list(train.preprocessing.fill)
    dropped = []
    steps, best_f2, in_tolerance = [], 0.0, True
    while inputs and in_tolerance:
        fitted = (train.only(inputs) if dropped else train).fit(settings, seed)
        [result] = holdout_results(split_df, [fitted.model])
        best_f2 = max(best_f2, result.f2_score)
        in_tolerance = result.f2_score >= best_f2 - tolerance
        inputs = sorted(inputs, key=fitted.importance.get, reverse=True)
        steps.append(
            (
                len(inputs),
                dropped,
                inputs,
                result.threshold,
                result.f2_score,
                in_tolerance,
            )
        )
        num_used = sum(gain > 0 for gain in fitted.importance.values())
        num_to_keep = min(num_used, len(inputs) - math.ceil(len(inputs) * drop_share))
        inputs, dropped = inputs[:num_to_keep], inputs[num_to_keep:]

    selected_step = len(steps) if in_tolerance else len(steps) - 1
    rows = [
        (number, *step, number == selected_step)
        for number, step in enumerate(steps, start=1)
    ]
    return create_dataframe(split_df.sparkSession, rows, _STEP_SCHEMA)
