"""Command-line interface with one subcommand per workflow step, all sharing one database."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clickflow import layout
from clickflow.features.tables import InvalidKeysError
from clickflow.jobs import (
    evaluate,
    feature_store,
    load,
    prepare,
    retrain,
    score,
    search,
    workflow,
)
from clickflow.jobs.experiments import RunPlan, train_and_evaluate
from clickflow.jobs.fares import predict_fares
from clickflow.jobs.train import LARGE_FOREST
from clickflow.models.learners import Forest
from clickflow.models.registry import (
    PRODUCTION,
    STAGES,
    MissingModelError,
    Registry,
    RegistryStore,
)
from clickflow.models.runs import read_runs, read_scores
from clickflow.models.training import NoTrainingRowsError
from clickflow.operators.profile import row_count
from clickflow.operators.vocabulary import index_categories
from clickflow.plans import (
    encoding,
    evaluation,
    features,
    loading,
    preparation,
    profiling,
    scoring,
    training,
)
from clickflow.session import get_session
from clickflow.sources.catalog import (
    TableExistsError,
    open_database,
    read_table,
    save_table,
)
from clickflow.streaming import monitoring
from clickflow.streaming.features import maintain_features
from clickflow.streaming.ingest import TYPED_TABLE, ingest_click_stream
from clickflow.streaming.scoring import score_stream
from clickflow.streaming.sinks import LostProgressError, create_file_stream_reader

PLAN_MODULES = (
    loading,
    profiling,
    features,
    preparation,
    encoding,
    training,
    scoring,
    evaluation,
)
STREAM_JOBS = (
    "features",
    "live_scores",
    "null_profile",
    "daily_metrics",
    "unseen_categories",
)
MAX_DISPLAY_ROWS = 40

# User-correctable errors, reported without a traceback.
EXPECTED_ERRORS = (
    InvalidKeysError,
    LostProgressError,
    MissingModelError,
    NoTrainingRowsError,
    TableExistsError,
)


class Commands:
    """CLI subcommands. Each public method takes its options and returns a DataFrame to display."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark, self.database = spark, database
        self.lookups = feature_store.get_published_lookups(database)

    def load(self, landing: str) -> DataFrame:
        """Load click and taxi files from the landing directory into raw and typed tables."""
        return load.summarize_tables(
            load.load_datasets(self.spark, landing, self.database)
        )

    def watch(self, clicks: str, every: str | None) -> DataFrame:
        """Ingest click files incrementally as they arrive."""
        ingest_click_stream(self.spark, clicks, self.database, every=every)
        if every:
            self.spark.streams.awaitAnyTermination()
        return row_count(self._table(TYPED_TABLE), ["split"])

    def follow(
        self, job: str, arrivals: str, source: str, every: str | None
    ) -> DataFrame:
        """Update a table from a file stream of typed rows or logged predictions."""
        schema = self.spark.read.parquet(arrivals).schema
        stream_df = (
            create_file_stream_reader(self.spark).schema(schema).parquet(arrivals)
        )
        table = self._name(job)
        if job == "features":
            maintain_features(stream_df, self.database, every=every)
        elif job == "live_scores":
            score_stream(
                stream_df, self._registry_with(score.MODEL_NAME), table, every=every
            )
        elif job == "null_profile":
            monitoring.track_null_profile(stream_df, table, every)
        elif job == "daily_metrics":
            monitoring.track_daily_metrics(stream_df, table, every)
        else:
            vocabulary = index_categories(
                self._usable(source), layout.CATEGORICAL_INPUTS
            )
            monitoring.track_unseen_categories(stream_df, vocabulary, table, every)
        if every:
            self.spark.streams.awaitAnyTermination()
        if job == "features":
            return feature_store.describe_feature_store(self.spark, self.database)
        return self._table(table)

    def profile(self, source: str) -> DataFrame:
        """Show the sparse and high-cardinality columns of a typed log."""
        return prepare.plan_drops(self._table(source)).to_frame(self.spark)

    def features(self, source: str, refresh: bool) -> DataFrame:
        """Publish the two feature tables from a log, or refresh them from a new batch."""
        log_df = load.typed_clicks(self._table(source))
        if refresh:
            return row_count(
                feature_store.refresh_feature_store(log_df, self.database), ["action"]
            )
        feature_store.build_feature_store(
            self.spark, log_df, self.database, resume=True
        )
        return feature_store.describe_feature_store(self.spark, self.database)

    def train(
        self,
        source: str,
        test: str,
        model: str,
        run_name: str,
        tag: list[tuple[str, str]],
        max_clicks: int,
        max_others: int,
        balanced: bool,
        bins: int,
        partitions: int | None,
        holdout: int | None,
    ) -> DataFrame:
        """Train a random forest, log and evaluate its test predictions, and register it."""
        learner = Forest(max_bins=bins)
        config = RunPlan(
            run_name, learner, max_clicks, max_others, balanced, dict(tag), partitions
        )
        test_df = prepare.filter_valid_labels(self._usable(test))
        test_df = prepare.select_holdout(test_df, holdout) if holdout else test_df
        train_df = self._usable(source)
        result = train_and_evaluate(
            config, train_df, test_df, self.lookups, self.database, model
        )
        self._store().register(model, result.run.package, result.run.run_id)
        return result.report

    def retrain(self, delivery: str, source: str, test: str, model: str) -> DataFrame:
        """Append a batch to the training log, retrain, and promote the model if it is better."""
        retrain.start_training_log(self._table(source), self.database)
        comparison_df = retrain.retrain(
            self._table(delivery), model, self._table(test), self._store()
        )
        return row_count(comparison_df, ["version", "n_train", "promoted"])

    def fares(self, landing: str) -> DataFrame:
        """Train on the taxi trips in the landing directory and predict test trip fares."""
        return predict_fares(self.spark, f"{landing}/{load.TAXI_FOLDER}", self.database)

    def tune(self, source: str, model: str, trials: int | None) -> DataFrame:
        """Cross-validate random forest hyperparameters on a sample and register the best model."""
        data = search.prepare_search_data(self._usable(source))
        if trials:
            results = search.search_forest_randomly(data, trials)
        else:
            results = search.search_forest_grid(data)
        best_run = search.save_search_results(
            results, data, self.lookups, self.database, model
        )
        self._store().register(model, best_run.package, best_run.run_id)
        return search.summarize_forest_trials(results, data)

    def search(self, source: str, model: str, minutes: float) -> DataFrame:
        """Compare classifier families on a sample and promote the best model to Production."""
        search.search_and_promote(
            self._usable(source), self.lookups, self._store(), model, minutes
        )
        return self.runs()

    def runs(self) -> DataFrame:
        """List the recorded training runs."""
        return read_runs(self.spark, self.database).orderBy("started_at")

    def report(self) -> DataFrame:
        """Compare runs using their logged test predictions."""
        scores_df = read_scores(self.spark, self.database)
        return evaluate.build_evaluation_report(
            scores_df, read_runs(self.spark, self.database)
        )

    def choose(self) -> DataFrame:
        """Promote each model's version with the lowest logged log loss to Production."""
        return evaluate.promote_best_versions(
            self._store(), read_scores(self.spark, self.database)
        )

    def compare(self, test: str) -> DataFrame:
        """Evaluate every registered version on all usable test rows."""
        return evaluate.compare_versions(
            self._registry(), prepare.filter_valid_labels(self._usable(test))
        )

    def promote(self, model: str, version: int | None, stage: str) -> DataFrame:
        """Transition a model version (the latest by default) to a stage."""
        model_version = self._registry().find(model, version=version)
        if model_version is None:
            raise SystemExit(f"{model} has no such version.")
        self._store().promote(model_version, stage)
        return self._registry().stages().select("model_name", "version", "stage")

    def score(self, test: str, output: str, model: str, stage: str) -> DataFrame:
        """Score a typed log into a new table using the model version in the given stage."""
        registry = self._registry_with(model, stage)
        save_table(
            score.score_log(registry, self._table(test), model, stage),
            self._name(output),
        )
        return row_count(self._table(output), ["version", "prediction"])

    def workflow(self, clicks: str, model: str) -> DataFrame:
        """Run the workflow from click file ingestion to scoring, resuming an interrupted run."""
        scores_df = workflow.files_to_scores(
            self.spark, clicks, self.database, model_name=model
        )
        return row_count(scores_df, [layout.LABEL, "prediction"])

    def plan(self, name: str, data_dir: str, output: str | None) -> DataFrame:
        """Run a built-in report or job on a directory of Parquet tables."""
        result_df = get_plans()[name](self.spark, data_dir)
        if output:
            save_table(result_df, self._name(output))
        return self._table(output) if output else result_df

    def _name(self, table: str) -> str:
        return table if "." in table else f"{self.database}.{table}"

    def _table(self, table: str) -> DataFrame:
        return read_table(self.spark, self._name(table))

    def _usable(self, table: str) -> DataFrame:
        return prepare.usable_rows(self._table(table), self.lookups)

    def _store(self) -> RegistryStore:
        return RegistryStore(self.spark, self.database)

    def _registry(self) -> Registry:
        return self._store().read(score.forest_inputs(self.lookups))

    def _registry_with(self, model: str, stage: str = PRODUCTION) -> Registry:
        registry = self._registry()
        if registry.find(model, stage=stage) is None:
            raise SystemExit(f"No version of {model} is in {stage}.")
        return registry


def get_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in plans, keyed by name."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _tag(text: str) -> tuple[str, str]:
    key, _, value = text.partition("=")
    return key, value


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser, deriving each subcommand's options from its method signature."""
    options = {
        "landing": {"required": True, "help": "folder that holds clicks/ and taxi/"},
        "clicks": {
            "required": True,
            "help": "folder that holds train/ and test/ click files",
        },
        "every": {"help": "keep running and look this often, such as '1 minute'"},
        "source": {"default": load.typed_table("train"), "help": "table to learn from"},
        "test": {
            "default": load.typed_table("test"),
            "help": "typed table to measure on or score",
        },
        "output": {"help": "new table for the result"},
        "refresh": {"action": "store_true", "help": "merge into the published tables"},
        "model": {"default": score.MODEL_NAME, "help": "name in the registry"},
        "version": {"type": int},
        "stage": {"default": PRODUCTION, "choices": STAGES},
        "delivery": {"required": True, "help": "raw or typed table of new rows"},
        "run_name": {"default": "forest", "help": "name in the log of runs"},
        "tag": {
            "action": "append",
            "default": [],
            "type": _tag,
            "metavar": "KEY=VALUE",
        },
        "max_clicks": {"type": int, "default": prepare.LARGE_CAP},
        "max_others": {"type": int, "default": prepare.LARGEST_NO_CLICK_CAP},
        "bins": {
            "type": int,
            "default": LARGE_FOREST.max_bins,
            "help": "most bins of one input",
        },
        "holdout": {"type": int, "help": "measure on only the first so many test rows"},
        "balanced": {
            "action": "store_true",
            "help": "use equally many clicks and non-clicks",
        },
        "partitions": {
            "type": int,
            "help": "training partitions; by default set by size",
        },
        "trials": {
            "type": int,
            "help": "draw this many settings at random instead of the grid",
        },
        "minutes": {
            "type": float,
            "default": search.SEARCH_MINUTES,
            "help": "time budget",
        },
        "job": {"required": True, "choices": STREAM_JOBS},
        "arrivals": {"required": True, "help": "folder in which Parquet files arrive"},
        "name": {"required": True, "choices": get_plans(), "metavar": "NAME"},
        "data_dir": {"required": True, "help": "folder of <table>.parquet"},
    }
    parser = argparse.ArgumentParser(prog="clickflow", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument("--catalog", help="catalog of the database")
    parser.add_argument(
        "--database", default="clickflow", help="created if it is absent"
    )
    parser.add_argument(
        "--location", help="folder of the database; by default in the warehouse"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, method in vars(Commands).items():
        if not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=method.__doc__, description=method.__doc__
            )
            for option in list(inspect.signature(method).parameters)[1:]:
                subparser.add_argument(
                    f"--{option.replace('_', '-')}", **options[option]
                )
    subparsers.choices["score"].set_defaults(output="scores")
    plan_parser = subparsers.choices["plan"]
    plan_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    plan_parser.epilog = "plans:\n" + "\n".join(
        f"  {name}\n      {plan.__doc__.splitlines()[0]}"
        for name, plan in sorted(get_plans().items())
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clickflow").setLevel(logging.INFO)
    spark = get_session(args.pop("master"))
    database = open_database(spark, *map(args.pop, ("database", "catalog", "location")))
    command = getattr(Commands(spark, database), args.pop("command"))
    try:
        command(**args).show(MAX_DISPLAY_ROWS, truncate=100)
    except EXPECTED_ERRORS as exc:
        raise SystemExit(str(exc)) from exc
