"""Index categorical values by their frequency in the training data.

The vocabulary is kept as a DataFrame. It is fitted for all columns in one pass and applied with
joins, so it does not need to fit on a single machine.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow import settings
from clickflow.functions.sql_text import quoted
from clickflow.operators.cardinality import value_counts
from clickflow.operators.joins import lookup_join
from clickflow.operators.ordering import with_row_numbers
from clickflow.sources.frames import create_small_dataframe
from clickflow.workspace import materialize

VOCABULARY_KEY = ["column_name", "value"]
VOCABULARY_SCHEMA = (
    "column_name string, value string, n_rows bigint, category_index int"
)
RATES = "rates"

# Memory overhead per entry in a broadcast hash table, excluding the value string.
ENTRY_OVERHEAD_BYTES = 64


def index_column(name: str) -> str:
    """Return the index column name for a categorical column."""
    return f"{name}_index"


def as_nominal(index: Column, size: int, name: str) -> Column:
    """Mark an index below ``size`` as nominal for ``pyspark.ml``, filling nulls with ``size``."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": max(size + 1, 2)}}
    return F.coalesce(index, F.lit(float(size))).alias(name, metadata=metadata)


@dataclass(frozen=True)
class Vocabulary:
    """A value-to-index mapping for a set of categorical columns.

    ``entries`` follows `VOCABULARY_SCHEMA`. ``sizes`` holds the cardinality of each column, and
    ``n_bytes`` is an upper bound on the in-memory size of the entries.
    """

    entries: DataFrame
    sizes: Mapping[str, int]
    n_bytes: int

    @property
    def columns(self) -> list[str]:
        """The columns that the vocabulary covers."""
        return list(self.sizes)

    def without(self, column: str) -> "Vocabulary":
        """Return a vocabulary that excludes ``column``."""
        sizes = {name: size for name, size in self.sizes.items() if name != column}
        return Vocabulary(
            self.entries.filter(F.col("column_name") != column), sizes, self.n_bytes
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_index`` for every column, marked as nominal for ``pyspark.ml``.

        Null and unseen values share one extra index, equal to the column's vocabulary size.
        """
        indices = [
            as_nominal(F.col(index_column(name)), size, index_column(name))
            for name, size in self.sizes.items()
        ]
        indexed = self.look_up(df, F.col("category_index"))
        return indexed.select(*map(quoted, df.columns), *indices)

    def look_up(self, df: DataFrame, field: Column) -> DataFrame:
        """Add ``field`` from each value's entry as ``<column>_index``, or null if none matches."""
        can_broadcast = self.n_bytes <= settings.BROADCAST_BYTES.of(df.sparkSession)
        return (
            self._join_broadcast(df, field)
            if can_broadcast
            else self._join_by_column(df, field)
        )

    def with_rates(
        self,
        df: DataFrame,
        label: str,
        fold: Column,
        n_folds: int,
        prior: float,
        prior_weight: float,
    ) -> "Vocabulary":
        """Add target encodings as `RATES`: each out-of-fold label mean, then the all-folds mean.

        Each mean is smoothed with ``prior_weight`` pseudo-observations of ``prior``. Rows with a
        null ``fold`` are ignored.
        """
        if not self.sizes:
            return Vocabulary(
                self.entries.withColumn(RATES, F.array(F.lit(prior))), {}, 0
            )
        row_fold = F.col("row")["_fold"]
        row_label = F.col("row")[label]
        rates = [
            (F.count_if((row_fold != k) & (row_label == 1)) + prior * prior_weight)
            / (F.count_if(row_fold != k) + prior_weight)
            for k in range(n_folds + 1)
        ]
        with_folds = df.withColumn("_fold", fold)
        rates_df = value_counts(
            with_folds, self.columns, F.array(*rates).alias(RATES)
        ).drop("n_rows")
        n_bytes = self.n_bytes + 8 * (len(rates) + 4) * sum(self.sizes.values())
        return Vocabulary(
            materialize(self.entries.join(rates_df, VOCABULARY_KEY)),
            self.sizes,
            n_bytes,
        )

    def unseen_values(self, df: DataFrame, id_col: str) -> DataFrame:
        """Return the out-of-vocabulary values in ``df``, including null.

        Each row includes ``column_name``, ``n_rows`` and ``first_row_id``. Values are aggregated
        before the anti join, so frequent values do not skew it.
        """
        counts = value_counts(
            df, self.columns, F.min(F.col("row")[id_col]).alias("first_row_id")
        )
        return counts.join(
            self.entries.select(*VOCABULARY_KEY), VOCABULARY_KEY, "left_anti"
        )

    def coverage(self, df: DataFrame, id_col: str) -> DataFrame:
        """Report each column's vocabulary size and its null and unseen counts in ``df``."""
        is_unseen = F.isnotnull("value")
        counts = {
            "n_null_rows": F.sum(F.when(~is_unseen, F.col("n_rows"))),
            "n_unseen_rows": F.sum(F.when(is_unseen, F.col("n_rows"))),
            "n_unseen_values": F.count("value"),
        }
        unmatched_counts = (
            self.unseen_values(df, id_col)
            .groupBy("column_name")
            .agg(*[count.alias(name) for name, count in counts.items()])
        )
        sizes = create_small_dataframe(
            df.sparkSession,
            self.sizes.items(),
            "column_name string, vocabulary_size bigint",
        )
        return sizes.join(unmatched_counts, "column_name", "left").fillna(
            0, list(counts)
        )

    def _join_broadcast(self, df: DataFrame, field: Column) -> DataFrame:
        # Combine column and value into one join key so that all joins reuse a single broadcast.
        position = F.array_position(F.lit(self.columns), F.col("column_name"))
        lookup_df = F.broadcast(
            self.entries.select(F.concat_ws(":", position, "value"), field)
        )
        for ordinal, name in enumerate(self.columns, start=1):
            condition = F.expr(f"_key = concat('{ordinal}:', STRING({quoted(name)}))")
            df = df.join(
                lookup_df.toDF("_key", index_column(name)), condition, "left"
            ).drop("_key")
        return df

    def _join_by_column(self, df: DataFrame, field: Column) -> DataFrame:
        joined = df
        for name in self.columns:
            entries = self.entries.filter(F.col("column_name") == name)
            lookup_df = entries.select("value", field).toDF(
                "_value", index_column(name)
            )
            key = F.expr(f"STRING({quoted(name)}) AS _value")
            joined = lookup_join(
                joined.select("*", key), [lookup_df], ["_value"], df.select(key)
            )
            joined = joined.drop("_value")
        return joined


def index_categories(train: DataFrame, cols: Sequence[str]) -> Vocabulary:
    """Index each column's values from 0 by descending frequency, breaking ties by UTF-8 bytes.

    Values are compared as strings, so the integer 10 sorts before an equally frequent 9.
    """
    spark = train.sparkSession
    if not cols:
        return Vocabulary(create_small_dataframe(spark, [], VOCABULARY_SCHEMA), {}, 0)
    counts = materialize(value_counts(train, cols).filter(F.isnotnull("value")))
    entry_bytes = F.octet_length("value") + ENTRY_OVERHEAD_BYTES
    totals = (
        counts.groupBy("column_name").agg(F.count("*"), F.sum(entry_bytes)).collect()
    )
    sizes = dict.fromkeys(cols, 0) | {name: size for name, size, _ in totals}

    order = [F.desc("n_rows"), F.asc("value")]
    if max(sizes.values()) <= settings.GROUP_ROWS.of(spark):
        window = Window.partitionBy("column_name").orderBy(*order)
        ranked = counts.withColumn("rank", F.row_number().over(window))
    else:
        ranked = with_row_numbers(counts, ["column_name"], order, "rank")
    index = (F.col("rank") - 1).cast("int").alias("category_index")
    entries = materialize(ranked.select(*VOCABULARY_KEY, "n_rows", index))
    return Vocabulary(entries, sizes, sum(n_bytes for _, _, n_bytes in totals))
