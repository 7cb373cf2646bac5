"""Models that predict an order's delivery time and late-delivery risk at purchase time.

Both are generalised linear models, which are fitted in a few passes regardless of data size. They take the ``facts``
from :func:`orderlake.models.delivery_features.order_facts`, train on the past orders and score the rest.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expm1,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    percentile_approx,
    try_divide,
    when,
    zeroifnull,
)

from orderlake.models.delivery_features import (
    PREDICTORS,
    save_target_encodings,
    with_features,
)
from orderlake.models.measure import Measure
from orderlake.operators.quantiles import value_ranks
from orderlake.sources.scratch import materialize

_PRIOR_WEIGHT = 0.1

# Distance in log space: an order that took about seven times the median gets a sample weight of 0.5.
_HALF_WEIGHT_DISTANCE = 2.0

# Larger exponents overflow a double.
_MAX_EXPONENT = 709.0


def train_delivery_time(facts: DataFrame, path: str) -> None:
    """Fit a regression on log delivery days, which targets the median, and save it to a new directory.

    For robustness, orders far from the median, such as those with placeholder dates, are down-weighted.
    """
    label = log1p("actual_days")
    distance = (label - log1p(_median_days(facts))) / _HALF_WEIGHT_DISTANCE
    _train(facts, label, 1 / (1 + distance**4), "gaussian", path)


def predict_delivery_time(facts: DataFrame, path: str) -> DataFrame:
    """Score new orders with the saved model, returning ``predicted_days`` and, where known, ``actual_days``."""
    days = expm1(greatest(least("prediction", lit(_MAX_EXPONENT)), lit(0.0)))
    return _predict(facts, path).select(
        "order_id", "actual_days", days.alias("predicted_days")
    )


def evaluate_delivery_time(facts: DataFrame, predictions: DataFrame) -> Measure:
    """Compute the mean absolute error in days, compared with a baseline that predicts the training median."""
    errors = predictions.select(
        F.abs(col("actual_days") - col("predicted_days")).alias("model"),
        F.abs(col("actual_days") - _median_days(facts)).alias("baseline"),
    )
    return Measure(
        "Delivery time, mean absolute error",
        *errors.agg(avg("model"), avg("baseline")).first(),
    )


def train_late_risk(facts: DataFrame, path: str) -> None:
    """Fit a logistic regression on whether past orders were delivered late, and save it to a new directory."""
    _train(facts, col("was_late").cast("double"), lit(1.0), "binomial", path)


def predict_late_risk(facts: DataFrame, path: str) -> DataFrame:
    """Score new orders with the saved model, returning ``late_probability`` and, where known, ``was_late``."""
    return _predict(facts, path).select(
        "order_id", "was_late", col("prediction").alias("late_probability")
    )


def evaluate_late_risk(predictions: DataFrame) -> Measure:
    """Compute the exact ROC AUC from the ranks of the late orders, compared with the random baseline of 0.5."""
    labelled = predictions.filter(isnotnull("was_late"))
    late_counts = (
        labelled.filter("was_late")
        .groupBy("late_probability")
        .agg(count("*").alias("late"))
    )
    ranked = value_ranks(labelled, [], "late_probability").join(
        late_counts, "late_probability"
    )
    positives = F.sum("late").cast("double")
    u_statistic = (
        F.sum(col("late") * (col("rows_below") + col("rows_equal") / 2))
        - positives * positives / 2
    )
    auc = try_divide(u_statistic, positives * (F.max("group_rows") - positives))
    return Measure(
        "Late delivery, area under the ROC curve", ranked.agg(auc).first()[0], 0.5
    )


def _median_days(facts: DataFrame) -> Column:
    orders = facts.filter("is_past").select("order_id", "actual_days").distinct()
    return orders.agg(percentile_approx("actual_days", 0.5)).scalar()


def _train(
    facts: DataFrame, label: Column, weight: Column, family: str, path: str
) -> None:
    training_facts = facts.filter("is_past")
    save_target_encodings(training_facts, path)
    labelled = with_features(training_facts, path).select(
        "features", label.alias("label"), weight.alias("weight")
    )
    examples = materialize(labelled.filter(isnotnull("label")))
    estimator = GeneralizedLinearRegression(family=family, weightCol="weight", tol=1e-3)
    estimator.fit(examples.union(_build_prior_examples(examples))).save(
        f"{path}/estimator"
    )


def _build_prior_examples(examples: DataFrame) -> DataFrame:
    """Build low-weight pseudo-observations that set each predictor in turn to 1 and -1, with the label at its mean.

    They act as a ridge penalty and keep the fit well defined when the training set is empty, has only one class
    or has a constant predictor.
    """
    num_features = len(PREDICTORS)
    mean_label = examples.agg(
        (zeroifnull(F.sum("label")) + 0.5) / (count("*") + 1)
    ).first()[0]
    row_id = col("id")
    features = array(
        *(
            when(row_id == i, 1.0).when(row_id == i + num_features, -1.0).otherwise(0.0)
            for i in range(num_features)
        )
    )
    rows = examples.sparkSession.range(2 * num_features, numPartitions=1)
    return rows.select(array_to_vector(features), lit(mean_label), lit(_PRIOR_WEIGHT))


def _predict(facts: DataFrame, path: str) -> DataFrame:
    model = GeneralizedLinearRegressionModel.load(f"{path}/estimator")
    return model.transform(with_features(facts.filter("NOT is_past"), path))
