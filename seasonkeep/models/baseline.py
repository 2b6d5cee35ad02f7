"""A linear churn model that serves as an interpretable baseline for the boosted trees."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from seasonkeep.functions.expressions import quoted
from seasonkeep.models.boosting import fitting_partitions, require_both_classes
from seasonkeep.models.preprocessing import Preprocessing
from seasonkeep.operators.distributions import get_numeric_features
from seasonkeep.operators.splits import labelled_rows
from seasonkeep.schemas import LABEL
from seasonkeep.sources.inputs import create_dataframe
from seasonkeep.sources.scratch import materialize

L2_PENALTY = 0.005


def fit_logistic_baseline(
    features: DataFrame, penalty: float = L2_PENALTY
) -> DataFrame:
    """Fit a ridge logistic regression of churn on the numeric features and return its coefficients.

    Inputs are median-imputed, log-transformed to sign(x) ln(1 + |x|) so that pooled accounts and
    placeholder dates do not dominate, and standardised so that the coefficients are comparable. The
    ``objective`` is the mean log loss plus ``penalty`` times the sum of squared coefficients.
    """
    columns = get_numeric_features(features)
    labelled_df = materialize(
        labelled_rows(features).selectExpr(LABEL, *map(quoted, columns))
    )
    num_partitions = fitting_partitions(sum(require_both_classes(labelled_df)))
    imputed_exprs = map(Preprocessing.fit(labelled_df).filled_number, columns)
    log_scaled_df = labelled_df.selectExpr(
        f"double(NOT {LABEL}) AS label",
        *[
            f"signum({x}) * log1p(abs({x})) AS x{index}"
            for index, x in enumerate(imputed_exprs)
        ],
    )
    # The penalty makes the objective strongly convex: at a gradient of 1e-5 it is within 1e-8 of
    # its minimum.
    regression = LogisticRegression(
        regParam=2 * penalty, standardization=False, maxIter=1_000, tol=1e-5
    )
    model = regression.fit(_standardise(log_scaled_df).coalesce(num_partitions))
    objective = model.summary.objectiveHistory[-1]
    terms = [
        *zip(columns, model.coefficients.toArray()),
        ("intercept", model.intercept),
    ]
    return create_dataframe(
        features.sparkSession,
        [(term, float(coefficient), objective) for term, coefficient in terms],
        "term string, coefficient double, objective double",
    )


def _standardise(df: DataFrame) -> DataFrame:
    """Return the label and a vector of the other columns, z-scored using the population stddev."""
    feature_cols = df.columns[1:]
    moments = df.selectExpr(
        *[f"array(avg({x}), stddev_pop({x}))" for x in feature_cols]
    ).first()
    scaled = [
        f"({x} - double('{mean!r}')) / double('{stddev!r}')" if stddev else "0D"
        for x, (mean, stddev) in zip(feature_cols, moments)
    ]
    vector = array_to_vector(expr(f"array({', '.join(scaled)})"))
    return df.select("label", vector.alias("features"))
