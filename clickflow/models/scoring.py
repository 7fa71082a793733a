"""Batch inference with a loaded model, a saved package, or the version in a registry stage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from clickflow.features.lookups import apply_lookups
from clickflow.models.forests.stored import StoredForest
from clickflow.models.package import ModelPackage, load_package
from clickflow.models.registry import ModelVersion, Registry
from clickflow.models.trained import TrainedModel
from clickflow.operators.columns import require_columns


def predict(model: TrainedModel | StoredForest, df: DataFrame) -> DataFrame:
    """Validate the input schema, then add ``rawPrediction``, ``probability`` and ``prediction``.

    Null and unseen categories are scored. Rows missing a numeric value are kept, with null outputs.
    """
    require_columns(df, [*model.numeric, *model.categorical])
    non_numeric = [
        n for n in model.numeric if not isinstance(df.schema[n].dataType, NumericType)
    ]
    if non_numeric:
        raise TypeError(f"The model needs numbers in {', '.join(non_numeric)}.")
    return model.predict(df)


def score_batch(
    model: ModelPackage | str, df: DataFrame, result_type: str = "double"
) -> DataFrame:
    """Score rows with a package or package folder, looking up any missing features.

    Adds those features, ``probability``, and ``prediction`` (1 or 0, cast to ``result_type``).
    """
    package = load_package(df.sparkSession, model) if isinstance(model, str) else model
    scored = predict(package.model, apply_lookups(df, package.lookups)).drop(
        "rawPrediction"
    )
    return scored.withColumn(
        "prediction", F.col("prediction").cast("int").cast(result_type)
    )


def score_version(
    registry: Registry,
    version: ModelVersion | None,
    df: DataFrame,
    result_type: str = "double",
) -> DataFrame:
    """Run `score_batch` with the result of `Registry.find` and add a ``version`` column.

    If ``version`` is None, returns an empty DataFrame with the usual output schema.
    """
    scored = score_batch(registry.package_of(version), df, result_type)
    return scored.withColumn(
        "version", F.lit(version.version if version else None).cast("int")
    )


def score_stage(
    registry: Registry,
    name: str,
    stage: str,
    df: DataFrame,
    result_type: str = "double",
) -> DataFrame:
    """Run `score_version` with the model version currently in ``stage``."""
    return score_version(registry, registry.find(name, stage=stage), df, result_type)
