"""Demand forecasts from saved models."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    date_add,
    element_at,
    explode,
    flatten,
    lit,
    posexplode,
    sequence,
    sqrt,
    transform,
    try_divide,
    var_pop,
    weekofyear,
    when,
)

from shelfcast.functions.numeric import absolute_percentage_error
from shelfcast.models.forest import Forest
from shelfcast.models.registry import DemandModel
from shelfcast.models.scoring import feature_vector
from shelfcast.operators import splits
from shelfcast.operators.demand import FOUR_WEEK_DAYS, WEEK_DAYS
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.replenishment import order_terms
from shelfcast.schemas import FEATURES
from shelfcast.sources.scratch import materialize

HORIZON_DAYS = 21


def score(features_df: DataFrame, model: DemandModel) -> DataFrame:
    """Add `prediction` and `residual` columns to complete feature rows."""
    return model.predict(features_df).withColumn(
        "residual", col("target") - col("prediction")
    )


def error_profile(features_df: DataFrame, model: DemandModel) -> DataFrame:
    """Compute each category's residual standard deviation on the training days and MAPE on the holdout days.

    Scores are pre-aggregated by day and the split is derived from those aggregates, so `features_df` is
    evaluated only once.
    """
    residual = col("target") - col("prediction")
    percentage_error = absolute_percentage_error(col("target"), col("prediction"))
    daily_stats_df = materialize(
        model.predict(features_df, keep_unmodelled=True)
        .groupBy("category", "sale_date")
        .agg(
            count("*").alias("n_rows"),
            avg(residual).alias("mean"),
            var_pop(residual).alias("variance"),
            F.sum(percentage_error).alias("errors"),
            count(percentage_error).alias("n_errors"),
        )
    )
    is_train = splits.is_train(daily_stats_df, weight="n_rows")
    n_train = when(is_train, col("n_rows"))
    category_window = Window.partitionBy("category")
    deviation = col("mean") - F.sum(n_train * col("mean")).over(
        category_window
    ) / F.sum(n_train).over(category_window)
    holdout_error_sum, n_holdout_errors = (
        F.sum(when(~is_train, col(name))) for name in ("errors", "n_errors")
    )
    return (
        daily_stats_df.withColumn(
            "squares", n_train * (col("variance") + F.pow(deviation, 2))
        )
        .groupBy("category")
        .agg(
            sqrt(try_divide(F.sum("squares"), F.sum(n_train) - 1)).alias(
                "residual_std"
            ),
            try_divide(holdout_error_sum, n_holdout_errors).alias("model_mape"),
        )
    )


def forecast_over_lead_time(
    next_day_df: DataFrame, suppliers_df: DataFrame, error_profile_df: DataFrame
) -> DataFrame:
    """Scale each next-day `prediction` by the product's lead time, with an interval of one residual standard deviation.

    A product without a supplier keeps its daily demand and gets nulls in the lead-time columns.
    """
    lead_times_df = order_terms(suppliers_df).select(
        "product_id", col("lead_time_days").alias("period_days")
    )
    demand = col("daily_demand") * col("period_days")
    residual_std = col("residual_std")
    return (
        join_lookup(
            next_day_df.join(lead_times_df, "product_id", "left"),
            error_profile_df,
            "category",
            "left",
        )
        .withColumnRenamed("prediction", "daily_demand")
        .withColumn("predicted_demand", demand)
        .withColumns(
            {
                "confidence_low": demand - residual_std,
                "confidence_high": demand + residual_std,
            }
        )
    )


def _recursive_predictor(forest: Forest) -> Callable[[np.ndarray], np.ndarray]:
    """Build a multi-step predictor whose inputs are the features, the last 28 quantities, and a month and week per step."""

    def predict_horizon(inputs: np.ndarray) -> np.ndarray:
        initial_features, series, calendar = np.split(
            inputs, [len(FEATURES), len(FEATURES) + FOUR_WEEK_DAYS], axis=1
        )
        features = dict(zip(FEATURES, initial_features.T))
        for month, week in zip(calendar.T[0::2], calendar.T[1::2]):
            lookback = series[:, -FOUR_WEEK_DAYS:]
            features.update(
                month=month,
                week_of_year=week,
                lag_1_week=lookback[:, -WEEK_DAYS],
                lag_4_week=lookback[:, 0],
                rolling_avg_4w=lookback.mean(axis=1),
                rolling_std_4w=lookback.std(axis=1, ddof=1),
            )
            series = np.column_stack(
                [series, forest.predict(np.column_stack(list(features.values())))]
            )
        predictions = series[:, FOUR_WEEK_DAYS:]
        return np.hstack([predictions, predictions.cumsum(axis=1)])

    return predict_horizon


def recursive_forecast(
    next_day_features_df: DataFrame, model: DemandModel, n_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast `n_days` consecutive days, feeding each prediction back into the lag features of later days.

    A product's state is only 28 values, so all steps run in one pass with no shuffle between them.
    """
    first_date = col("forecast_date")
    step = col("step")
    dates = sequence(first_date, date_add(first_date, n_days - 1))
    calendar = flatten(
        transform(dates, lambda day: array(F.month(day), weekofyear(day)))
    )
    inputs = concat(
        feature_vector(),
        col("recent").cast("array<double>"),
        calendar.cast("array<double>"),
    )
    return (
        model.trees.apply(
            model.encode(next_day_features_df), inputs, _recursive_predictor
        )
        .withColumn("step", explode(sequence(lit(1), lit(n_days))))
        .select(
            "product_id",
            "step",
            date_add(first_date, step - 1).alias("forecast_date"),
            element_at("outputs", step).alias("prediction"),
            element_at("outputs", step + n_days).alias("cumulative_demand"),
        )
    )


def error_by_tree_count(features_df: DataFrame, model: DemandModel) -> DataFrame:
    """Compute each category's RMSE and MAPE from staged predictions, using the first `n_trees` trees for every count."""
    staged_df = model.trees.apply(
        model.encode(features_df),
        feature_vector(),
        lambda forest: lambda inputs: forest.leaf_values(inputs).cumsum(axis=1),
    )
    target = col("target")
    prediction = col("prediction")
    return (
        staged_df.select(
            "category", "target", posexplode("outputs").alias("place", "prediction")
        )
        .groupBy("category", (col("place") + 1).alias("n_trees"))
        .agg(
            count("*").alias("n_rows"),
            sqrt(avg((target - prediction) * (target - prediction))).alias("rmse"),
            avg(absolute_percentage_error(target, prediction)).alias("mape"),
        )
    )
