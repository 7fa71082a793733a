"""A fitted encoder and classifier, used and stored as one model."""

from collections import defaultdict
from functools import partial

from pyspark.ml import Transformer
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    ProbabilisticClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.missing import all_present
from clickflow.functions.numeric import predicted_class
from clickflow.models.encoding import FeatureEncoder
from clickflow.sources import files
from clickflow.workspace import run_in_parallel

_CLASSIFIER_TYPES = {
    cls.__name__: cls
    for cls in (
        RandomForestClassificationModel,
        GBTClassificationModel,
        LogisticRegressionModel,
    )
}


def classify(
    classifier: ProbabilisticClassificationModel, encoded: DataFrame
) -> DataFrame:
    """Add ``rawPrediction``, ``probability`` and ``prediction`` for the click class, as doubles."""
    scores = {
        name: vector_to_array(F.col(name))[1]
        for name in ("rawPrediction", "probability")
    }
    scored = classifier.transform(encoded).withColumns(scores)
    return scored.withColumn("prediction", predicted_class(F.col("probability")))


class TrainedModel(Transformer):
    """Encodes rows and classifies them.

    ``transform`` returns the vector columns Spark's evaluators expect; `predict` returns doubles.
    """

    def __init__(
        self, encoder: FeatureEncoder, classifier: ProbabilisticClassificationModel
    ):
        super().__init__()
        self.encoder = encoder
        self.classifier = classifier
        self.numeric = encoder.numeric
        self.categorical = tuple(encoder.vocabulary.columns)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the output columns of `classify`. They are null if a numeric feature is missing."""
        scored = classify(self.classifier, self.encoder.transform(df))
        scorable = all_present(df, self.numeric)
        output_cols = ("rawPrediction", "probability", "prediction")
        return scored.select(
            *df.columns,
            *[F.when(scorable, F.col(name)).alias(name) for name in output_cols],
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder."""
        writer = self.classifier.write().session(spark)
        savers = {"encoder": self.encoder.save, "classifier": writer.save}
        run_in_parallel(
            spark, [partial(save, f"{folder}/{name}") for name, save in savers.items()]
        )
        class_name = type(self.classifier).__name__
        files.write_json(spark, f"{folder}/model.json", {"classifier": class_name})

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TrainedModel":
        """Read a model written by `save`."""
        model_cls = _CLASSIFIER_TYPES[
            files.read_json(spark, f"{folder}/model.json")["classifier"]
        ]
        classifier = model_cls.read().session(spark).load(f"{folder}/classifier")
        return cls(FeatureEncoder.load(spark, f"{folder}/encoder"), classifier)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.classifier.transform(self.encoder.transform(dataset))


def load_saved_trees(
    spark: SparkSession, folder: str
) -> tuple[FeatureEncoder, dict[int, dict[int, Row]]]:
    """Load a saved forest's encoder and its nodes in Spark's format, keyed by tree and node ID."""
    class_name = files.read_json(spark, f"{folder}/model.json")["classifier"]
    if _CLASSIFIER_TYPES[class_name] is not RandomForestClassificationModel:
        raise ValueError(f"{folder} holds a {class_name}, not a random forest.")
    trees = defaultdict(dict)
    for tree_no, node in spark.read.parquet(f"{folder}/classifier/data").collect():
        trees[tree_no][node.id] = node
    return FeatureEncoder.load(spark, f"{folder}/encoder"), trees
