"""Registry of saved category models, each stored with the label encodings it was trained on."""

from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from shelfcast.models.scoring import TreeModels
from shelfcast.operators import encoders
from shelfcast.schemas import FEATURES
from shelfcast.sources.store import Store, StoreVersion
from shelfcast.sources.tables import Tables

TREES_TABLE = "trained_trees"
METADATA_TABLE = "model_metadata"
MODEL_ENCODERS_TABLE = "model_encoders"
ERROR_PROFILE_TABLE = "error_profile"
PROFILE_INPUT_TABLES = ("model_trees", "product_sales", "sales_context", "products")

# Labels the `model_trees` input table was trained on, ordered by their encoded value.
IMPORTED_MODEL_LABELS = {
    "weather_condition": ("Cloudy", "Rainy", "Snowy", "Sunny"),
    "category": ("Clothing", "Electronics", "Furniture", "Groceries", "Toys"),
}


@dataclass(frozen=True)
class DemandModel:
    """Per-category tree models and the preprocessing needed to apply them.

    `add_codes` label-encodes feature rows with the encodings used in training, and `category` selects
    the model for each row.
    """

    trees: TreeModels
    add_codes: Callable[[DataFrame], DataFrame]
    category: Column

    def encode(self, rows: DataFrame) -> DataFrame:
        """Label-encode raw feature rows and set the model key for `trees`."""
        return self.add_codes(rows).withColumn("category", self.category)

    def predict(self, rows: DataFrame, keep_unmodelled: bool = False) -> DataFrame:
        """Add the encoded features and `prediction`."""
        return self.trees.predict(self.encode(rows), keep_unmodelled)

    def explain(self, rows: DataFrame) -> DataFrame:
        """Add the encoded features, `prediction` and its Shapley contributions."""
        return self.trees.explain(self.encode(rows))


def encode_for_imported(rows: DataFrame) -> DataFrame:
    """Add the label encodings that the `model_trees` input table expects."""
    return encoders.encode_by_position(
        rows,
        {name: lit(list(labels)) for name, labels in IMPORTED_MODEL_LABELS.items()},
    )


def load_trained(version: StoreVersion) -> DemandModel:
    """Load models trained by this library. Products without a category use the model named 'unknown'."""
    trees = TreeModels(version.read(TREES_TABLE))
    encodings = encoders.load(version, MODEL_ENCODERS_TABLE)
    return DemandModel(
        trees, lambda rows: encoders.encode(rows, encodings), encoders.label("category")
    )


def _load_imported(tables: Tables) -> DemandModel:
    return DemandModel(
        TreeModels(tables.model_trees), encode_for_imported, col("category")
    )


def load(tables: Tables, model_dir: str | None = None) -> DemandModel:
    """Load the trained models in `model_dir`, or the imported ones if it is unset or holds only their error profile."""
    version = Store(tables.spark, model_dir).current() if model_dir else None
    if version is None or TREES_TABLE not in version and ERROR_PROFILE_TABLE in version:
        return _load_imported(tables)
    return load_trained(version)


def save_errors(
    tables: Tables, model_dir: str, compute_profile: Callable[[DemandModel], DataFrame]
) -> DataFrame:
    """Compute and publish the error profile of the models in `model_dir`, falling back to the imported models."""
    version = Store(tables.spark, model_dir).current()
    if TREES_TABLE not in version:
        version.notes[ERROR_PROFILE_TABLE] = tables.files_digest(*PROFILE_INPUT_TABLES)
    version.replace(
        ERROR_PROFILE_TABLE,
        compute_profile(
            load_trained(version) if TREES_TABLE in version else _load_imported(tables)
        ),
    )
    version.publish()
    return version.read(ERROR_PROFILE_TABLE)


def load_error_profile(tables: Tables, model_dir: str | None) -> DataFrame | None:
    """Load the error profile in `model_dir`. Return None if it is missing, or is for imported models whose inputs changed."""
    version = Store(tables.spark, model_dir).current() if model_dir else None
    if version is None or ERROR_PROFILE_TABLE not in version:
        return None
    input_digest = version.notes.get(ERROR_PROFILE_TABLE)
    is_current = (
        TREES_TABLE in version
        or input_digest is not None
        and input_digest == tables.files_digest(*PROFILE_INPUT_TABLES)
    )
    return version.read(ERROR_PROFILE_TABLE) if is_current else None
