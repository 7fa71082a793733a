"""Source tables in a data directory, and the derived inputs shared by most plans."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickflow import layout
from clickflow.features.lookups import FeatureLookup
from clickflow.jobs.feature_store import build_feature_store, build_ad_hoc_lookups
from clickflow.jobs.prepare import usable_rows
from clickflow.jobs.score import forest_inputs
from clickflow.models.registry import TABLE_SCHEMAS, Registry, RegistryStore
from clickflow.models.runs import RUNS_SCHEMA, RUNS_TABLE, SCORES_SCHEMA, SCORES_TABLE
from clickflow.operators.rows import union_with_tag
from clickflow.operators.vocabulary import Vocabulary, index_categories
from clickflow.sources.catalog import save_table, scratch_database
from clickflow.sources.frames import read_dataset
from clickflow.workspace import run_in_parallel


class PlanInputs:
    """Inputs for a single plan run, each loaded or built lazily on first access.

    With ``publish``, features are written to feature tables in `database`, as saved models require.
    """

    def __init__(self, spark: SparkSession, data_dir: str, publish: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.publish = publish

    def table(self, name: str) -> DataFrame:
        """Read a table from the data directory."""
        return read_dataset(self.spark, self.data_dir, name)

    @cached_property
    def train(self) -> DataFrame:
        """The typed training log."""
        return self.table("ads_train")

    @cached_property
    def test(self) -> DataFrame:
        """The typed test log."""
        return self.table("ads_test")

    @property
    def logs(self) -> dict[str, DataFrame]:
        """The training and test logs, keyed by split name."""
        return {"train": self.train, "test": self.test}

    @property
    def stacked_logs(self) -> DataFrame:
        """The union of both logs, tagged with a ``split`` column."""
        return union_with_tag(self.logs)

    @cached_property
    def database(self) -> str:
        """A new scratch database for this run's output."""
        return scratch_database(self.spark, "clickflow")

    @cached_property
    def lookups(self) -> list[FeatureLookup]:
        """Lookups for the first-occurrence features, built from the training log only."""
        if self.publish:
            return build_feature_store(self.spark, self.train, self.database)
        return build_ad_hoc_lookups(self.train)

    @cached_property
    def usable_train(self) -> DataFrame:
        """The training rows with no missing model inputs."""
        return usable_rows(self.train, self.lookups)

    @cached_property
    def usable_test(self) -> DataFrame:
        """The test rows with no missing model inputs."""
        return usable_rows(self.test, self.lookups)

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The vocabulary fitted on the usable training rows, regardless of label."""
        return index_categories(self.usable_train, layout.CATEGORICAL_INPUTS)

    @cached_property
    def registry(self) -> Registry:
        """The read-only model registry in the data directory."""
        readers = [partial(self.table, name) for name in TABLE_SCHEMAS]
        *tables, lookups = run_in_parallel(self.spark, [*readers, lambda: self.lookups])
        return Registry(*tables, forest_inputs(lookups))

    def copy_registry(self, models: bool = True) -> RegistryStore:
        """Create a writable registry copy; ``models`` includes the nodes needed for scoring."""
        store = RegistryStore(self.spark, self.database)
        names = [name for name in TABLE_SCHEMAS if models or name != "model_nodes"]
        store.add(**{name: self.table(name) for name in names})
        return store

    def copy_run_log(self) -> None:
        """Copy previous runs and their logged predictions into `database`."""
        for name, schema in {
            RUNS_TABLE: RUNS_SCHEMA,
            SCORES_TABLE: SCORES_SCHEMA,
        }.items():
            save_table(
                self.table(name).to(StructType.fromDDL(schema)),
                f"{self.database}.{name}",
            )
