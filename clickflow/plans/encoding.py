"""Plans that build the training vocabulary, category indices and feature vectors."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow import layout
from clickflow.models.encoding import FEATURES_COL, FeatureEncoder
from clickflow.operators.rows import union_with_tag
from clickflow.operators.vocabulary import index_column
from clickflow.plans.inputs import PlanInputs


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values of each categorical input, indexed by training frequency."""
    return PlanInputs(spark, data_dir).vocabulary.entries


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index test rows with the training vocabulary; null and unseen values share an extra index."""
    inputs = PlanInputs(spark, data_dir)
    indexed = inputs.vocabulary.transform(inputs.test)
    return indexed.select(layout.ROW_ID, *map(index_column, layout.CATEGORICAL_INPUTS))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the 21-element feature vector for every usable training and test row."""
    inputs = PlanInputs(spark, data_dir)
    usable_df = union_with_tag(
        {"train": inputs.usable_train, "test": inputs.usable_test}
    )
    encoded = FeatureEncoder(layout.NUMERIC_INPUTS, inputs.vocabulary).transform(
        usable_df
    )
    feature_array = vector_to_array(F.col(FEATURES_COL)).alias(FEATURES_COL)
    return encoded.select("split", layout.ROW_ID, layout.LABEL, feature_array)


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the test log's null and out-of-vocabulary counts per categorical input."""
    inputs = PlanInputs(spark, data_dir)
    return inputs.vocabulary.coverage(inputs.test, layout.ROW_ID)
