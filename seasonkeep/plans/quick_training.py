"""Lightweight training queries for smoke-testing a dataset or cluster in seconds.

They use all rows and features, like the ``training`` queries, but with fewer trials and trees.
"""

from pyspark.sql import DataFrame, SparkSession

from seasonkeep.models.boosting import TreeSettings
from seasonkeep.models.tuning import QUICK_SEARCH
from seasonkeep.plans import training

QUICK_TREES = TreeSettings(n_estimators=12, learning_rate=0.15, max_depth=3)


def boosted_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a small model and score the training and holdout customers."""
    return training.boosted_churn_model(spark, data_dir, QUICK_TREES)


def tuning_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quick hyperparameter search and return its trials."""
    return training.tuning_trials(spark, data_dir, QUICK_SEARCH)


def train_and_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the quick search's best model in a scratch registry and return its scores."""
    return training.train_and_register(spark, data_dir, budget=QUICK_SEARCH)


def renewal_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full workflow with the quick search in a scratch warehouse and return predictions."""
    return training.renewal_workflow(spark, data_dir, budget=QUICK_SEARCH)


def cross_validated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold scores for all labelled customers using small models."""
    return training.cross_validated_scores(spark, data_dir, QUICK_TREES)


def feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run backward feature elimination with a small model and return each step."""
    return training.feature_elimination(spark, data_dir, QUICK_TREES)
