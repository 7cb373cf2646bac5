"""Product category prediction from weight and dimensions.

The classifier is Gaussian naive Bayes on log-transformed features, with each feature's variance pooled across
categories. It is fitted from sums alone and ignores missing values. Predictions are out-of-fold: each product is
scored by a model trained on the other folds, so a suggestion can reveal that the product is mislabelled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    log,
    pmod,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from orderlake.models.measure import Measure
from orderlake.operators.joins import broadcast_if_small, lookup
from orderlake.schemas import PRODUCT_MEASURES
from orderlake.sources.scratch import materialize

FOLDS = 10

# Prior variance of each log-transformed feature.
_PRIOR_VARIANCE = 0.05


def suggest_categories(dim_product: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Each product's ``known_category``, and a ``suggested_category`` unless no other product has a label."""
    log_features = [log(name).alias(name) for name in PRODUCT_MEASURES]
    fold = pmod(xxhash64("product_id"), lit(num_folds)).cast("int").alias("fold")
    label = col("product_category_name_english").alias("known_category")
    products = materialize(dim_product.select("product_id", label, fold, *log_features))
    labelled = products.filter(isnotnull("known_category"))
    with_models = lookup(
        products,
        broadcast_if_small(
            materialize(_fit_fold_models(labelled, num_folds)), size("categories")
        ),
        "fold",
    )
    suggestion = coalesce(
        array_min(transform("categories", _category_cost))["name"],
        _fallback_label(labelled),
    )
    return with_models.select(
        "product_id", "known_category", suggestion.alias("suggested_category")
    )


def evaluate_suggestions(suggestions: DataFrame) -> Measure:
    """Compute accuracy on labelled products, compared with a majority-class baseline."""
    is_correct = col("suggested_category") == col("known_category")
    accuracies = (
        suggestions.filter(isnotnull("known_category"))
        .groupBy("known_category")
        .agg(count("*").alias("products"), count_if(is_correct).alias("right"))
        .agg(F.sum("right") / F.sum("products"), F.max("products") / F.sum("products"))
    )
    return Measure("Product category, accuracy", *accuracies.first())


def _category_cost(category: Column) -> Column:
    """Return a (cost, name) struct, where cost is the category's negative log-posterior up to a constant."""
    cost = -log(category["products"])
    for name in PRODUCT_MEASURES:
        deviation = col(name) - coalesce(category[name], col(f"{name}_mean"))
        cost += zeroifnull(deviation * deviation / (2 * col(f"{name}_variance")))
    return struct(cost.alias("cost"), category["name"].alias("name"))


def _fit_fold_models(labelled: DataFrame, num_folds: int) -> DataFrame:
    """Return one row per fold with category counts, feature means and pooled variances from the other folds."""
    aggregations = {"products": count("*")}
    for name in PRODUCT_MEASURES:
        aggregations |= {
            f"{name}_n": count(name),
            f"{name}_sum": F.sum(name),
            f"{name}_squares": F.sum(col(name) ** 2),
        }
    other_folds = explode(array_except(lit(list(range(num_folds))), array("fold")))
    category_stats = (
        labelled.groupBy("fold", "known_category")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .withColumn("fold", other_folds)
        .groupBy("fold", "known_category")
        .agg(*(F.sum(name).alias(name) for name in aggregations))
    )

    means = []
    pooled_stats = []
    for name in PRODUCT_MEASURES:
        n = col(f"{name}_n")
        total = col(f"{name}_sum")
        mean = try_divide(total, n)
        sum_of_squares = F.sum(col(f"{name}_squares") - total * mean)
        dof = F.sum(n) - count(total)
        means.append(mean.alias(name))
        pooled_stats.append(try_divide(F.sum(total), F.sum(n)).alias(f"{name}_mean"))
        pooled_stats.append(
            ((F.abs(sum_of_squares) + _PRIOR_VARIANCE) / (dof + 1)).alias(
                f"{name}_variance"
            )
        )
    category = struct(col("known_category").alias("name"), "products", *means)
    return category_stats.groupBy("fold").agg(
        collect_list(category).alias("categories"), *pooled_stats
    )


def _fallback_label(labelled: DataFrame) -> Column:
    """Return another product's label, for use when all labelled products are in the current product's fold."""
    product = struct("product_id", "known_category")
    candidates = labelled.agg(
        struct(F.min(product).alias("first"), F.max(product).alias("last"))
    ).scalar()

    def get_label_if_other_product(candidate: Column) -> Column:
        return when(
            candidate["product_id"] != col("product_id"), candidate["known_category"]
        )

    return coalesce(
        get_label_if_other_product(candidates["first"]),
        get_label_if_other_product(candidates["last"]),
    )
