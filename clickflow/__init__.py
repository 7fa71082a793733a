"""Ad-click prediction on Apache Spark, from raw log ingestion to scoring.

The API exported here works on any table. The click workflow jobs are in `clickflow.jobs`.
"""

from clickflow.features.lookups import FeatureLookup, lookup_features, training_set
from clickflow.features.tables import create_feature_table, merge_feature_table
from clickflow.models.auto import auto_classify
from clickflow.models.encoding import assemble_features
from clickflow.models.learners import BoostedTrees, Forest, Logistic, train_forest
from clickflow.models.package import ModelPackage, load_package, save_package
from clickflow.models.portable import fit_portable_forest
from clickflow.models.registry import RegistryStore
from clickflow.models.scoring import predict, score_batch, score_stage
from clickflow.models.training import TrainingData, fit_pipeline
from clickflow.models.tuning import grid_search, random_search
from clickflow.operators.calibration import calibrate
from clickflow.operators.cardinality import cardinality_profile
from clickflow.operators.casting import cast_leading
from clickflow.operators.columns import (
    drop_high_cardinality,
    drop_sparse,
    prune_columns,
    select_features,
)
from clickflow.operators.keys import first_per_key, sum_of_firsts
from clickflow.operators.metrics import (
    accuracy,
    binary_metrics,
    log_loss,
    weighted_f1,
    weighted_precision,
    weighted_recall,
)
from clickflow.operators.partitioning import partition_profile, rebalance
from clickflow.operators.profile import null_attrition, null_profile, row_count
from clickflow.operators.roc import roc_auc, roc_auc_estimate, roc_curve
from clickflow.operators.rows import drop_nulls, filter_label, union_all
from clickflow.operators.sampling import (
    balance_classes,
    cap_per_class,
    take_rows,
    thin_classes,
)
from clickflow.operators.vocabulary import index_categories
from clickflow.sources.catalog import (
    open_database,
    publish_tables,
    read_table,
    save_table,
)
from clickflow.sources.delimited import read_csv, read_tsv
from clickflow.sources.landing import file_manifest

__version__ = "0.1.0"

__all__ = [
    "BoostedTrees",
    "FeatureLookup",
    "Forest",
    "Logistic",
    "ModelPackage",
    "RegistryStore",
    "TrainingData",
    "accuracy",
    "assemble_features",
    "auto_classify",
    "balance_classes",
    "binary_metrics",
    "calibrate",
    "cap_per_class",
    "cardinality_profile",
    "cast_leading",
    "create_feature_table",
    "drop_high_cardinality",
    "drop_nulls",
    "drop_sparse",
    "file_manifest",
    "filter_label",
    "first_per_key",
    "fit_pipeline",
    "fit_portable_forest",
    "grid_search",
    "index_categories",
    "load_package",
    "log_loss",
    "lookup_features",
    "merge_feature_table",
    "null_attrition",
    "null_profile",
    "open_database",
    "partition_profile",
    "predict",
    "prune_columns",
    "publish_tables",
    "random_search",
    "read_csv",
    "read_table",
    "read_tsv",
    "rebalance",
    "roc_auc",
    "roc_auc_estimate",
    "roc_curve",
    "row_count",
    "save_package",
    "save_table",
    "score_batch",
    "score_stage",
    "select_features",
    "sum_of_firsts",
    "take_rows",
    "thin_classes",
    "train_forest",
    "training_set",
    "union_all",
    "weighted_f1",
    "weighted_precision",
    "weighted_recall",
]
