"""Encode numeric and categorical columns as a feature vector for classifiers."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.numeric import signed_log
from clickflow.operators.vocabulary import (
    RATES,
    VOCABULARY_SCHEMA,
    Vocabulary,
    index_column,
    as_nominal,
)
from clickflow.sources import files

FEATURES_COL = "features"


def assemble_features(
    df: DataFrame,
    numeric: Sequence[str],
    indexed: Sequence[str],
    allow_missing: bool = False,
) -> DataFrame:
    """Assemble the ``numeric`` columns, then the ``indexed`` columns, into a ``features`` vector.

    Columns indexed by a `Vocabulary` keep their nominal metadata, so trees treat them as unordered.
    A missing value raises an error, or becomes NaN with ``allow_missing``.
    """
    assembler = VectorAssembler(
        inputCols=[*numeric, *indexed],
        outputCol=FEATURES_COL,
        handleInvalid="keep" if allow_missing else "error",
    )
    return assembler.transform(df)


def get_vector_size(df: DataFrame) -> int:
    """Return the size of the ``features`` vector."""
    return df.schema[FEATURES_COL].metadata["ml_attr"]["num_attrs"]


def get_categorical_slots(df: DataFrame) -> dict[int, int]:
    """Map the index of each categorical slot in ``features`` to its cardinality."""
    slots = (
        df.schema[FEATURES_COL]
        .metadata.get("ml_attr", {})
        .get("attrs", {})
        .get("nominal", [])
    )
    return {slot["idx"]: slot.get("num_vals") or len(slot["vals"]) for slot in slots}


class FeatureSlot(NamedTuple):
    """A vector slot covering ``size`` consecutive category indices of a column, from ``first``.

    Indices in that range are encoded as ``index - first``, and all others as ``size``.
    """

    column: str
    first: int
    size: int


class FeatureEncoder(Transformer):
    """Transformer that adds a ``features`` column using a vocabulary fitted on the training data.

    For trees, numeric columns pass through and categories are index-encoded. A column with too many
    categories for ``max_bins`` is split across several slots, so categories are never merged. With
    ``linear``, numeric columns get a signed log transform and categories are one-hot encoded, with
    all zeros for unseen categories. With a ``prior``, the vocabulary must include rates, and each
    category is encoded as its index and its click rate (target encoding). Unseen categories use the
    prior as their rate.
    """

    def __init__(
        self,
        numeric: Sequence[str],
        vocabulary: Vocabulary,
        linear: bool = False,
        max_bins: int | None = None,
        prior: float | None = None,
    ):
        super().__init__()
        self.numeric = tuple(numeric)
        self.vocabulary = vocabulary
        self.linear = linear
        self.max_bins = max_bins
        self.prior = prior
        slot_capacity = (max_bins or 2**31) - 1
        self.slots = tuple(
            FeatureSlot(name, start, min(slot_capacity, size - start))
            for name, size in vocabulary.sizes.items()
            for start in range(0, max(size, 1), slot_capacity)
        )

    def save(self, folder: str) -> None:
        """Write the encoder to a new folder."""
        entries = self.vocabulary.entries
        entries.write.parquet(f"{folder}/vocabulary")
        metadata = {
            "numeric": self.numeric,
            "linear": self.linear,
            "max_bins": self.max_bins,
            "prior": self.prior,
            "sizes": self.vocabulary.sizes,
            "n_bytes": self.vocabulary.n_bytes,
        }
        files.write_json(entries.sparkSession, f"{folder}/encoder.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureEncoder":
        """Read an encoder written by `save`."""
        metadata = files.read_json(spark, f"{folder}/encoder.json")
        prior = metadata.get("prior")
        schema = VOCABULARY_SCHEMA + (
            "" if prior is None else f", {RATES} array<double>"
        )
        entries = spark.read.schema(schema).parquet(f"{folder}/vocabulary")
        vocabulary = Vocabulary(entries, metadata["sizes"], metadata["n_bytes"])
        return cls(
            metadata["numeric"],
            vocabulary,
            metadata["linear"],
            metadata.get("max_bins"),
            prior,
        )

    def transform_out_of_fold(self, df: DataFrame, fold: Column) -> DataFrame:
        """Apply out-of-fold target encoding. Rows with a null ``fold`` use rates from all folds."""
        encoded_df = self.vocabulary.look_up(df, F.struct("category_index", RATES))
        rate_index = F.coalesce(fold.cast("int") + 1, F.lit(-1))
        feature_exprs = {}
        for name, size in self.vocabulary.sizes.items():
            entry = F.col(index_column(name))
            feature_exprs[f"{name}_rank"] = F.coalesce(
                entry.category_index, F.lit(size)
            )
            rate = F.element_at(entry[RATES], rate_index)
            feature_exprs[f"{name}_rate"] = F.coalesce(rate, F.lit(self.prior))
        assembled_df = assemble_features(
            encoded_df.withColumns(feature_exprs),
            self.numeric,
            list(feature_exprs),
            True,
        )
        return assembled_df.select(*df.columns, FEATURES_COL)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.prior is not None:
            return self.transform_out_of_fold(dataset, F.lit(None))
        encoded_df = self.vocabulary.transform(dataset)
        numeric_cols = self.numeric
        categorical_cols = [index_column(name) for name in self.vocabulary.columns]
        if self.linear:
            log_exprs = {
                f"{name}_log": signed_log(F.col(name)) for name in numeric_cols
            }
            encoded_df, numeric_cols = encoded_df.withColumns(log_exprs), list(
                log_exprs
            )
        if self.linear and categorical_cols:
            one_hot_cols = [f"{name}_indicators" for name in self.vocabulary.columns]
            # The last index is reserved for unseen categories. Fitting only reads column metadata.
            one_hot = OneHotEncoder(
                inputCols=categorical_cols, outputCols=one_hot_cols, dropLast=True
            )
            encoded_df = one_hot.fit(encoded_df).transform(encoded_df)
            categorical_cols = one_hot_cols
        elif len(self.slots) > len(categorical_cols):
            categorical_cols = [
                f"{index_column(slot.column)}_{slot.first}" for slot in self.slots
            ]
            encoded_df = encoded_df.select(
                "*", *map(_encode_slot, self.slots, categorical_cols)
            )
        assembled_df = assemble_features(
            encoded_df, numeric_cols, categorical_cols, allow_missing=True
        )
        return assembled_df.select(*dataset.columns, FEATURES_COL)


def _encode_slot(slot: FeatureSlot, name: str) -> Column:
    local_index = F.col(index_column(slot.column)) - slot.first
    return as_nominal(
        F.when(local_index.between(0, slot.size - 1), local_index), slot.size, name
    )
