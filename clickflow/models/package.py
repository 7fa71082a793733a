"""A model saved together with its feature lookups, its input schema and an input example.

Layout of a package folder::

    model/           the encoder and the classifier
    input_example/   a few rows of model inputs, as Parquet
    package.json     input schema and lookups; written last as the completion marker
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickflow.features.lookups import FeatureLookup
from clickflow.models.forests.stored import StoredForest
from clickflow.models.trained import TrainedModel
from clickflow.operators.columns import select_features
from clickflow.operators.sampling import take_rows
from clickflow.sources import files
from clickflow.sources.catalog import database_folder, get_database_name, open_database
from clickflow.workspace import run_in_parallel

MODEL_FOLDER = "model"
EXAMPLE_ROWS = 10


@dataclass(frozen=True)
class ModelPackage:
    """A model and the lookups that supply features missing from the scoring input."""

    model: TrainedModel | StoredForest
    lookups: Sequence[FeatureLookup] = ()


def save_package(package: ModelPackage, folder: str, training_df: DataFrame) -> None:
    """Write a trained model to a new folder, with a schema and input example from ``training_df``.

    Lookups are saved as feature table names, so the model always uses the feature values that are
    current at scoring time.
    """
    spark = training_df.sparkSession
    model = package.model
    lookups = [_describe_lookup(spark, lookup) for lookup in package.lookups]
    inputs = select_features(training_df, model.numeric, model.categorical)
    example = take_rows(inputs, EXAMPLE_ROWS)
    run_in_parallel(
        spark,
        [
            partial(model.save, spark, f"{folder}/{MODEL_FOLDER}"),
            partial(example.write.parquet, f"{folder}/input_example"),
        ],
    )
    metadata = {"input_schema": inputs.schema.toNullable().toDDL(), "lookups": lookups}
    files.write_json(spark, f"{folder}/package.json", metadata)


def load_package(spark: SparkSession, folder: str) -> ModelPackage:
    """Load a package, opening its feature databases if they are not in the catalog."""
    lookups = []
    for spec in files.read_json(spark, f"{folder}/package.json")["lookups"]:
        open_database(spark, spec["database"], location=spec["database_folder"])
        table = f"{spec['database']}.{spec['table']}"
        lookups.append(FeatureLookup(table, spec["key"], spec["features"]))
    return ModelPackage(TrainedModel.load(spark, f"{folder}/{MODEL_FOLDER}"), lookups)


def read_input_example(spark: SparkSession, folder: str) -> DataFrame:
    """Read a package's example rows using its saved input schema."""
    schema = StructType.fromDDL(
        files.read_json(spark, f"{folder}/package.json")["input_schema"]
    )
    return spark.read.schema(schema).parquet(f"{folder}/input_example")


def _describe_lookup(spark: SparkSession, lookup: FeatureLookup) -> dict[str, Any]:
    if not isinstance(lookup.table, str):
        raise ValueError(
            "A model can be saved only with lookups of published feature tables."
        )
    database = get_database_name(spark, lookup.table)
    return {
        "database": database,
        "database_folder": database_folder(spark, database),
        "table": lookup.table.rpartition(".")[2],
        "key": lookup.keys,
        "features": lookup.features,
    }
