"""Scores, forecasts and explanations from saved models.

Every job uses the models that a training job published in `model_dir`, falling back to the `model_trees` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, when

from shelfcast.functions.dates import latest_date
from shelfcast.models import forecasting, registry
from shelfcast.models.registry import DemandModel
from shelfcast.models.scoring import ATTRIBUTION_COLUMNS
from shelfcast.operators import demand, explanations, features, narration, splits
from shelfcast.operators.series import ProductSeries, filter_by_product
from shelfcast.plans.feature_sets import build_feature_rows, join_sales_with_context
from shelfcast.schemas import FEATURES
from shelfcast.session import run_in_parallel
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import Tables

BAND_COLUMNS = ("confidence_low", "confidence_high")


def next_day_rows(tables: Tables, product_id: str | None = None) -> DataFrame:
    """Build each product's unencoded feature row for the day after the history ends."""
    return features.build_next_day_features(
        join_sales_with_context(tables, product_id),
        tables.products,
        latest_date(tables.sales),
    )


def _load_history_and_model(
    tables: Tables, model_dir: str | None, product_id: str | None = None
) -> tuple[DataFrame, DemandModel]:
    loaders = [
        lambda: build_feature_rows(tables, product_id),
        lambda: registry.load(tables, model_dir),
    ]
    return tuple(run_in_parallel(tables.spark, loaders))


def _load_explanation_templates(tables: Tables) -> explanations.Wordings:
    if "factor_templates" in tables:
        return explanations.read_wordings(tables.templates)
    return explanations.DEFAULT_WORDINGS


def next_day_features(
    spark: SparkSession, data_dir: str, product_id: str | None = None
) -> DataFrame:
    """Build each product's feature row for the day after the history ends, encoded for the imported model."""
    encoded = registry.encode_for_imported(
        next_day_rows(Tables(spark, data_dir), product_id)
    )
    return encoded.select("product_id", "forecast_date", *FEATURES)


def saved_model_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return predicted and actual sales, with residuals, over the full history."""
    scores = forecasting.score(
        *_load_history_and_model(Tables(spark, data_dir), model_dir)
    )
    return scores.select(
        "sale_id",
        "product_id",
        "category",
        "sale_date",
        "target",
        "prediction",
        "residual",
    )


def save_error_profile(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Save the models' error profile in `model_dir`, so forecasts get confidence bands without rescoring the history.

    For models trained in that directory, the profile is valid until they are retrained. In any other directory,
    the profile describes the imported models and is valid as long as its source files are unchanged.
    """
    tables = Tables(spark, data_dir)
    return registry.save_errors(
        tables,
        model_dir,
        lambda model: forecasting.error_profile(build_feature_rows(tables), model),
    )


def _compute_lead_time_forecasts(
    tables: Tables, model_dir: str | None, product_id: str | None, explain: bool
) -> DataFrame:
    saved_profile = registry.load_error_profile(tables, model_dir)

    def load_sales() -> DataFrame:
        """Join sales to their context. If the history must be scored, materialize the full join for reuse."""
        if saved_profile is None:
            return materialize(join_sales_with_context(tables))
        return join_sales_with_context(tables, product_id)

    sales, model = run_in_parallel(
        tables.spark, [load_sales, lambda: registry.load(tables, model_dir)]
    )

    def predict_next_day() -> DataFrame:
        feature_rows = features.build_next_day_features(
            filter_by_product(sales, product_id),
            tables.products,
            latest_date(tables.sales),
        )
        if not explain:
            return materialize(
                model.predict(feature_rows).select(
                    "product_id", "category", "prediction"
                )
            )
        explained = explanations.with_factors(
            model.explain(feature_rows), _load_explanation_templates(tables)
        )
        return materialize(
            explained.select("product_id", "category", "prediction", "reasons")
        )

    def get_error_profile() -> DataFrame:
        if saved_profile is not None:
            return saved_profile
        history = features.build_product_history(
            ProductSeries.of(sales), tables.products
        )
        return forecasting.error_profile(features.filter_complete_rows(history), model)

    predictions, error_profile = run_in_parallel(
        tables.spark, [predict_next_day, get_error_profile]
    )
    return forecasting.forecast_over_lead_time(
        predictions, filter_by_product(tables.suppliers, product_id), error_profile
    )


def build_explained_forecasts(
    tables: Tables, model_dir: str | None, product_id: str | None
) -> DataFrame:
    """Build lead-time forecasts and their `reasons`, both from the same feature row."""
    forecasts = _compute_lead_time_forecasts(
        tables, model_dir, product_id, explain=True
    )
    return forecasts.select(
        "product_id", "daily_demand", "predicted_demand", *BAND_COLUMNS, "reasons"
    )


def lead_time_forecast(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    product_id: str | None = None,
) -> DataFrame:
    """Forecast demand over each product's lead time, with a confidence band and the model's held-out error."""
    forecasts = _compute_lead_time_forecasts(
        Tables(spark, data_dir), model_dir, product_id, explain=False
    )
    return forecasts.filter(col("period_days").isNotNull()).select(
        "product_id",
        "period_days",
        "daily_demand",
        "predicted_demand",
        "residual_std",
        *BAND_COLUMNS,
        "model_mape"
    )


def recursive_daily_forecast(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    n_days: int = forecasting.HORIZON_DAYS,
) -> DataFrame:
    """Forecast the next `n_days` recursively, feeding each prediction into the lag features of later days."""
    tables = Tables(spark, data_dir)
    return forecasting.recursive_forecast(
        next_day_rows(tables), registry.load(tables, model_dir), n_days
    )


def model_error_by_trees(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the held-out error after each tree, for tuning the number of trees per category."""
    feature_rows, model = _load_history_and_model(Tables(spark, data_dir), model_dir)
    feature_rows = materialize(feature_rows.drop("product_id"))
    return forecasting.error_by_tree_count(
        feature_rows.filter(~splits.is_train(feature_rows)), model
    )


def feature_attribution(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    product_id: str | None = None,
) -> DataFrame:
    """Compute the exact Shapley contribution of each feature to every prediction over the history."""
    feature_rows, model = _load_history_and_model(
        Tables(spark, data_dir), model_dir, product_id
    )
    return model.explain(feature_rows).select(
        "sale_id", "product_id", *ATTRIBUTION_COLUMNS
    )


def top_factors(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    n_factors: int = explanations.N_FACTORS,
    product_id: str | None = None,
) -> DataFrame:
    """Return the top contributing factors for each product's next-day forecast, described in plain language."""
    tables = Tables(spark, data_dir)
    attributions = registry.load(tables, model_dir).explain(
        next_day_rows(tables, product_id)
    )
    return explanations.factor_rows(
        explanations.with_factors(
            attributions, _load_explanation_templates(tables), n_factors
        )
    )


def global_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank features by mean absolute contribution, per category and overall."""
    feature_rows, model = _load_history_and_model(Tables(spark, data_dir), model_dir)
    return explanations.importance(model.explain(feature_rows))


def global_importance_approx(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    sample_rows: int = 5000,
    seed: int = 42,
) -> DataFrame:
    """Estimate feature importance per category from a uniform, deterministic sample of its rows."""
    tables = Tables(spark, data_dir)
    feature_rows, model = _load_history_and_model(tables, model_dir)
    product_totals = demand.demand_totals(tables.sales).join(
        tables.products, "product_id"
    )
    category_counts = product_totals.groupBy(model.category.alias("category")).agg(
        F.sum("n_rows").alias("n_rows")
    )
    encoded = model.encode(feature_rows).select("sale_id", "category", *FEATURES)
    sample = splits.sample_per_key(
        encoded, "category", sample_rows, seed, expected=category_counts
    )
    return explanations.estimated_importance(model.trees.explain(sample))


def trend_explanation(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    product_id: str | None = None,
) -> DataFrame:
    """Return each product's recent trend, its forecast, and a draft explanation in plain language."""
    tables = Tables(spark, data_dir)
    growth = col("growth_rate")
    direction = (
        when(growth > 0, "up").when(growth < 0, "down").when(growth == 0, "flat")
    )
    return (
        demand.demand_trend(tables.sales, product_id=product_id)
        .join(
            build_explained_forecasts(tables, model_dir, product_id),
            "product_id",
            "left",
        )
        .withColumns({"direction": direction, "reasons": coalesce("reasons", array())})
        .select(
            "product_id",
            "growth_rate",
            "ma7_latest",
            "direction",
            "predicted_demand",
            *BAND_COLUMNS,
            "reasons"
        )
        .withColumn("draft", narration.build_forecast_draft())
    )
