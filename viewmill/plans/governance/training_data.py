"""Training data manifests that link a model to the exact data it was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.errors import DataValidationError
from viewmill.operators.frames import project
from viewmill.operators.profiling import fingerprint
from viewmill.sources.raw import load
from viewmill.sources.warehouse import Warehouse

MANIFEST_TABLE = "training_data_manifest"
MIN_TEST_AUC = 0.75

# Maximum number of changed countries listed in a validation error.
_MAX_REPORTED_COUNTRIES = 20


def write_manifest(
    samples: DataFrame, store: Warehouse, test_auc: float | None = None
) -> DataFrame:
    """Store the fingerprint of each country's rows, with the test AUC of the model trained on them."""
    store.table(MANIFEST_TABLE).replace(
        fingerprint(samples, ["country"]), properties={"test_auc": test_auc}
    )
    return store.read(MANIFEST_TABLE)


def find_changed_countries(samples: DataFrame, store: Warehouse) -> DataFrame:
    """Return countries whose fingerprint differs from the stored manifest, including added and removed countries."""
    manifest = project(store.read(MANIFEST_TABLE), "country", recorded="fingerprint")
    joined_df = fingerprint(samples, ["country"]).join(manifest, "country", "full")
    return joined_df.filter(~F.col("fingerprint").eqNullSafe(F.col("recorded"))).select(
        "country"
    )


def validate_promotion(
    samples: DataFrame, store: Warehouse, min_auc: float = MIN_TEST_AUC
) -> None:
    """Raise `DataValidationError` if the data changed since training or the test AUC is missing or below `min_auc`."""
    if changed_countries := [
        row.country
        for row in find_changed_countries(samples, store)
        .orderBy("country")
        .take(_MAX_REPORTED_COUNTRIES + 1)
    ]:
        suffix = " and more" if len(changed_countries) > _MAX_REPORTED_COUNTRIES else ""
        raise DataValidationError(
            f"The training data has changed for {', '.join(changed_countries[:_MAX_REPORTED_COUNTRIES])}{suffix}"
        )
    test_auc = store.table(MANIFEST_TABLE).properties["test_auc"]
    if test_auc is None or test_auc < min_auc:
        raise DataValidationError(
            f"The recorded test AUC is {test_auc}, but promotion needs {min_auc}"
        )


def training_data_fingerprint(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    *,
    test_auc: float | None = None,
) -> DataFrame:
    """Fingerprint the churn training data by country so that changes can be detected before model promotion."""
    return write_manifest(
        load(spark, data_dir, "churn_samples"), Warehouse(spark, warehouse), test_auc
    )
