"""Model registry that stores versions and their stages in three tables.

``model_versions`` lists the versions. Each version's model is either the package in the referenced
folder or its rows in ``model_nodes``. ``stage_requests`` is an append-only log from which current
stages are derived. A promotion is therefore a single row, so no crash or race condition can leave
a model with two Production versions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickflow.features.lookups import FeatureLookup
from clickflow.models.forests.stored import NODES_SCHEMA, StoredForest
from clickflow.models.package import ModelPackage, load_package
from clickflow.models.runs import new_id, utc_now
from clickflow.sources.catalog import ensure_table, read_table, save_table
from clickflow.sources.frames import create_small_dataframe
from clickflow.workspace import run_in_parallel

NO_STAGE, STAGING, PRODUCTION, ARCHIVED = STAGES = (
    "None",
    "Staging",
    "Production",
    "Archived",
)

TABLE_SCHEMAS = {
    "model_versions": (
        "version_id bigint, model_name string, version int, run_id bigint,"
        " created_at timestamp_ntz, package string"
    ),
    "stage_requests": (
        "request_id bigint, version_id bigint, stage string, requested_at timestamp_ntz"
    ),
    "model_nodes": NODES_SCHEMA,
}


class MissingModelError(LookupError):
    """A registered version has neither a package nor nodes."""


@dataclass(frozen=True)
class ModelVersion:
    """A registered model version. ``package`` is its folder, or None if it is stored as nodes."""

    version_id: int
    version: int
    package: str | None = None


@dataclass(frozen=True)
class ForestInputs:
    """Input features and lookups for stored forests, which the nodes table does not record."""

    numeric: Sequence[str] = ()
    categorical: Sequence[str] = ()
    lookups: Sequence[FeatureLookup] = ()


def resolve_current_stages(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """Add each version's current ``stage``, derived from the request log.

    The log need not be replayed. A version's stage comes from its latest request, unless that
    was for Production and another version of the model was promoted later, which archived it.
    """
    order_key = F.struct("requested_at", "request_id")
    latest = requests.groupBy("version_id").agg(
        F.max_by("stage", order_key).alias("stage"),
        F.max(F.when(F.col("stage") == PRODUCTION, order_key)).alias("promoted"),
    )
    superseded = F.col("promoted") < F.max("promoted").over(
        Window.partitionBy("model_name")
    )
    stage = F.when((F.col("stage") == PRODUCTION) & superseded, ARCHIVED).otherwise(
        F.col("stage")
    )
    return versions.join(latest, "version_id", "left").select(
        *versions.columns, F.coalesce(stage, F.lit(NO_STAGE)).alias("stage")
    )


@dataclass(frozen=True)
class Registry:
    """A snapshot of the registry tables, for finding and loading models."""

    versions: DataFrame
    requests: DataFrame
    nodes: DataFrame
    forest_inputs: ForestInputs = ForestInputs()

    def stages(self) -> DataFrame:
        """Return every version with its current ``stage``."""
        return resolve_current_stages(self.versions, self.requests)

    def find(
        self,
        name: str,
        stage: str | None = None,
        version: int | None = None,
        run_id: int | None = None,
    ) -> ModelVersion | None:
        """Return a model's highest version matching the given filters, or None."""
        matches = self.versions.filter(F.col("model_name") == name)
        if stage is not None:
            _require_stage(stage)
            matches = resolve_current_stages(matches, self.requests)
        for column, value in {
            "stage": stage,
            "version": version,
            "run_id": run_id,
        }.items():
            if value is not None:
                matches = matches.filter(F.col(column) == value)
        row = matches.orderBy(F.desc("version"), F.desc("version_id")).first()
        return row and ModelVersion(
            row.version_id, row.version, row.asDict().get("package")
        )

    def package_of(self, version: ModelVersion | None) -> ModelPackage:
        """Load a version's model package. None gives an empty forest, which returns no rows."""
        if version and version.package:
            return load_package(self.versions.sparkSession, version.package)
        if version and self.nodes_of(version).isEmpty():
            raise MissingModelError(
                f"Version {version.version} is registered without its model."
            )
        inputs = self.forest_inputs
        forest = StoredForest(
            self.nodes_of(version), inputs.numeric, inputs.categorical
        )
        return ModelPackage(forest, inputs.lookups)

    def nodes_of(self, version: ModelVersion | None) -> DataFrame:
        """Return a version's nodes. The result is empty for a packaged version or None."""
        return self.nodes.filter(
            F.col("version_id") == F.lit(version and version.version_id)
        )


class RegistryStore:
    """Registers and promotes model versions in a database, creating the tables if needed."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark, self.database = spark, database
        tables = TABLE_SCHEMAS.items()
        run_in_parallel(
            spark,
            [partial(ensure_table, spark, f"{database}.{t}", s) for t, s in tables],
        )

    def read(self, forest_inputs: ForestInputs = ForestInputs()) -> Registry:
        """Return a snapshot of the current registry."""
        return Registry(*map(self._read, TABLE_SCHEMAS), forest_inputs)

    def add(self, **tables: DataFrame) -> None:
        """Append rows to the named tables, for example when copying another registry."""
        run_in_parallel(
            self.spark, [partial(self._append, *table) for table in tables.items()]
        )

    def register(
        self, name: str, model: str | DataFrame, run_id: int | None = None
    ) -> ModelVersion:
        """Register a package folder or a forest's nodes as the next version of a model."""
        versions = self._read("model_versions").filter(F.col("model_name") == name)
        max_version = versions.agg(F.zeroifnull(F.max("version"))).collect()[0][0]
        created = ModelVersion(
            new_id(), max_version + 1, model if isinstance(model, str) else None
        )
        if created.package is None:
            self._append(
                "model_nodes", model.withColumn("version_id", F.lit(created.version_id))
            )
        row = (
            created.version_id,
            name,
            created.version,
            run_id,
            utc_now(),
            created.package,
        )
        self._append(
            "model_versions", create_small_dataframe(self.spark, [row], versions.schema)
        )
        return created

    def move(self, versions: DataFrame, stage: str) -> None:
        """Atomically transition every ``version_id`` in ``versions`` to ``stage``.

        The new requests sort after all existing ones in the log, regardless of clock skew.
        """
        _require_stage(stage)
        log = self._read("stage_requests")
        last_id, last_time = log.agg(
            F.max("request_id"), F.max("requested_at")
        ).collect()[0]
        requested_at = max(filter(None, [utc_now(), last_time]))
        # There are only a few rows; write a single file so that they take effect atomically.
        requests = versions.repartition(1).select(
            (F.monotonically_increasing_id() + (last_id or 0) + 1).alias("request_id"),
            "version_id",
            F.lit(stage).alias("stage"),
            F.lit(requested_at.isoformat()).cast("timestamp_ntz").alias("requested_at"),
        )
        self._append("stage_requests", requests)

    def promote(self, version: ModelVersion, stage: str = PRODUCTION) -> None:
        """Transition one version to a stage. A new Production version archives the previous one."""
        self.move(
            create_small_dataframe(
                self.spark, [(version.version_id,)], "version_id bigint"
            ),
            stage,
        )

    def _read(self, table: str) -> DataFrame:
        return read_table(self.spark, f"{self.database}.{table}")

    def _append(self, table: str, df: DataFrame) -> None:
        conformed = df.to(StructType.fromDDL(TABLE_SCHEMAS[table]))
        save_table(conformed, f"{self.database}.{table}", mode="append")


def _require_stage(stage: str) -> None:
    if stage not in STAGES:
        raise ValueError(f"stage must be one of {', '.join(STAGES)}, not {stage!r}.")
