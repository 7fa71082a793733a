"""A forest and its feature encoding as a ``PipelineModel`` that loads without this library."""

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow import settings
from clickflow.functions.numeric import predicted_class
from clickflow.models.encoding import FEATURES_COL
from clickflow.models.learners import MIN_DERIVED_BINS, Forest
from clickflow.models.training import TrainingData
from clickflow.operators.vocabulary import Vocabulary, index_column


def fit_portable_forest(data: TrainingData, forest: Forest = Forest()) -> PipelineModel:
    """Fit a pipeline of built-in Spark ML stages (indexers, assembler, forest) for raw inputs.

    A Spark indexer uses one slot per column and stores its labels in the model. The forest thus
    gets enough bins for the highest-cardinality column, and the vocabulary must fit on one machine.
    A vocabulary larger than `settings.PORTABLE_BYTES` is rejected before fitting, never truncated.
    In that case use a `ModelPackage`, which keeps the vocabulary as a table.
    """
    vocabulary = data.vocabulary
    max_bytes = settings.PORTABLE_BYTES.of(data.spark)
    if vocabulary.n_bytes > max_bytes:
        raise ValueError(
            f"The vocabulary takes {vocabulary.n_bytes:,} bytes, and a portable model may hold "
            f"{max_bytes:,}. Raise {settings.PORTABLE_BYTES.key} or use a ModelPackage."
        )
    max_cardinality = max(vocabulary.sizes.values(), default=0)
    bins = max(forest.max_bins or MIN_DERIVED_BINS, max_cardinality + 1)
    classifier = data.fit(replace(forest, max_bins=bins)).classifier
    index_cols = [index_column(name) for name in vocabulary.columns]
    assembler = VectorAssembler(
        inputCols=[*data.numeric, *index_cols], outputCol=FEATURES_COL
    )
    indexers = [
        StringIndexerModel.from_labels(labels, name, index_column(name), "keep")
        for name, labels in _collect_category_labels(vocabulary).items()
    ]
    return PipelineModel([*indexers, assembler, classifier])


def score_portable(pipeline: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``n_unseen`` (the number of unseen categories), ``probability`` and ``prediction``."""
    n_unseen = F.lit(0)
    for stage in pipeline.stages:
        if isinstance(stage, StringIndexerModel):
            n_unseen += (F.col(stage.getOutputCol()) == len(stage.labels)).cast("int")
    probability = vector_to_array(F.col("probability"))[1]
    return pipeline.transform(df).select(
        *df.columns,
        n_unseen.alias("n_unseen"),
        probability.alias("probability"),
        predicted_class(probability).alias("prediction"),
    )


def _collect_category_labels(vocabulary: Vocabulary) -> dict[str, list[str]]:
    """Return each column's labels in index order. Only the labels are collected to the driver."""
    sorted_labels = F.sort_array(F.collect_list(F.struct("category_index", "value")))[
        "value"
    ]
    labels_by_column = dict(
        vocabulary.entries.groupBy("column_name").agg(sorted_labels).collect()
    )
    return {name: labels_by_column.get(name, []) for name in vocabulary.columns}
