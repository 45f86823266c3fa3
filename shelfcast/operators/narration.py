"""Generate buyer-facing text and validate that rewording preserves its numbers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    array_join,
    bround,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    format_string,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    substr,
    transform,
    when,
)

# Matches a signed number that isn't part of a word or an id.
NUMBER_PATTERN = r"(?<![\p{L}\p{N}])(-?[0-9]+(?:[.,][0-9]+)*)"

# Matches `NUMBER_PATTERN` together with the preceding word, if any.
PHRASE_PATTERN = rf"(?:\p{{L}}+[^\p{{L}}\p{{N}}]+?)?{NUMBER_PATTERN}"

CHECK_COLUMNS = ("lost_numbers", "added_numbers", "moved_numbers", "numbers_intact")

# Recommendation columns whose non-null values must appear in the generated text.
STATED_FIGURES = (
    "current_stock",
    "lead_time_days",
    "forecasted_demand",
    "confidence_low",
    "confidence_high",
    "safety_stock",
    "reorder_qty",
)


def _format_units(name: str) -> Column:
    return bround(name).cast("long").cast("string")


def _format_sentence(template: str, *col_names: str) -> Column:
    """Format `template` with the columns rounded to whole units. Returns null if the first column is null."""
    return when(
        col(col_names[0]).isNotNull(),
        format_string(template, *map(_format_units, col_names)),
    )


def build_forecast_draft() -> Column:
    """Format `reasons` as a bulleted list, followed by the forecast and its confidence interval."""
    bullets = transform("reasons", lambda reason: concat(lit("- "), reason))
    return concat_ws(
        "\n",
        when(size("reasons") > 0, "What drives the forecast:"),
        bullets,
        coalesce(
            _format_sentence(
                "Expected demand until an order arrives: %s units", "predicted_demand"
            ),
            lit("No forecast is available for this product"),
        ),
        _format_sentence(
            "Likely range: %s to %s units", "confidence_low", "confidence_high"
        ),
    )


def _build_recommendation_text() -> Column:
    clauses = transform(
        "reasons",
        lambda text: concat(lower(F.left(text, lit(1))), substr(text, lit(2))),
    )
    forecast_prefix = when(col("forecast_source") == "model", "We expect").otherwise(
        "Going by average sales, we expect"
    )
    forecast_text = concat_ws(
        "",
        forecast_prefix,
        _format_sentence(" to sell about %s units in that time", "forecasted_demand"),
        _format_sentence(
            " (likely between %s and %s)", "confidence_low", "confidence_high"
        ),
        _format_sentence(", and want %s more in reserve.", "safety_stock"),
    )
    order_text = when(
        col("needs_order"),
        _format_sentence("We recommend ordering %s units.", "reorder_qty"),
    ).otherwise(
        _format_sentence(
            "Stock covers that, so no order is needed yet; the smallest one would be %s units.",
            "reorder_qty",
        )
    )
    return concat_ws(
        " ",
        "product_name",
        _format_sentence(
            "has %s units in stock, and an order takes %s days to arrive.",
            "current_stock",
            "lead_time_days",
        ),
        forecast_text,
        when(
            size("reasons") > 0,
            format_string("Behind this forecast: %s.", array_join(clauses, "; ")),
        ),
        order_text,
    )


def _extract_matches(pattern: str, name: str) -> Column:
    return regexp_extract_all(lower(coalesce(name, lit(""))), lit(pattern), 0)


def _multiset_difference(left: Column, right: Column) -> Column:
    """Return the elements of `left` that remain after removing one occurrence for each match in `right`."""

    def count_occurrences(value: Column, array: Column) -> Column:
        return size(F.filter(array, lambda element: element == value))

    return F.filter(
        left,
        lambda value, index: count_occurrences(value, F.slice(left, 1, index + 1))
        > count_occurrences(value, right),
    )


def narrate_recommendations(
    recommendations: DataFrame, reword: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Generate a short narrative for each recommendation and validate it against the recommendation's figures.

    `reword` is an optional column function applied to the text, such as a UDF that calls a language model.
    `lost_numbers` lists figures that occur less often in the final text than in the original, and `added_numbers`
    lists numbers that occur more often; a changed number shows up in both. If both are empty,
    `moved_numbers` lists figures whose position and preceding word both changed.
    """
    figures = array_compact(F.array([_format_units(name) for name in STATED_FIGURES]))
    figures_before = col("figures_before")
    figures_after = col("figures_after")
    counts_match = size("lost_numbers") + size("added_numbers") == 0

    def extract_figures(name: str) -> Column:
        return F.filter(
            _extract_matches(NUMBER_PATTERN, name),
            lambda number: array_contains(figures, number),
        )

    def has_moved(figure: Column, index: Column) -> Column:
        in_new_phrase = exists(
            "new_phrases",
            lambda phrase: regexp_extract(phrase, f"{NUMBER_PATTERN}$", 1) == figure,
        )
        return counts_match & (get(figures_before, index) != figure) & in_new_phrase

    return (
        recommendations.withColumn("plain_text", _build_recommendation_text())
        .withColumn(
            "narrative", reword(col("plain_text")) if reword else col("plain_text")
        )
        .withColumns(
            {
                "figures_before": extract_figures("plain_text"),
                "figures_after": extract_figures("narrative"),
            }
        )
        .withColumns(
            {
                "numbers_before": _extract_matches(NUMBER_PATTERN, "plain_text"),
                "numbers_after": _extract_matches(NUMBER_PATTERN, "narrative"),
            }
        )
        .withColumn(
            "new_phrases",
            array_except(
                _extract_matches(PHRASE_PATTERN, "narrative"),
                _extract_matches(PHRASE_PATTERN, "plain_text"),
            ),
        )
        .withColumn("lost_numbers", _multiset_difference(figures_before, figures_after))
        .withColumn(
            "added_numbers",
            _multiset_difference(col("numbers_after"), col("numbers_before")),
        )
        .withColumn("moved_numbers", F.filter(figures_after, has_moved))
        .withColumn("numbers_intact", counts_match & (size("moved_numbers") == 0))
        .select("product_id", "needs_order", "reorder_qty", "narrative", *CHECK_COLUMNS)
    )
