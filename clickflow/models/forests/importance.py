"""Feature importance for stored forests, based on contributions to predicted probabilities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.models.forests.stored import score_forests
from clickflow.sources.frames import create_small_dataframe
from clickflow.workspace import materialize

IMPORTANCE_SCHEMA = (
    "feature string, n_splits bigint, importance double, importance_rank int"
)


def compute_feature_importance(
    df: DataFrame, nodes: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Rank the features of one version's ``nodes`` by mean absolute contribution over ``df``.

    Each split on a decision path attributes the change in ``click_share`` to the split feature. A
    feature's contribution is the sum of those changes divided by the number of trees. Ties at nine
    decimal places are broken by input order. The result is empty if there are no trees or no rows.
    """
    features = [*numeric, *categorical]
    n_roots = F.count_if(F.col("node_no") == 1)
    counts = nodes.groupBy("feature").agg(F.count("*"), n_roots).collect()
    n_splits = {row[0]: row[1] for row in counts}
    n_trees = sum(row[2] for row in counts)
    if not n_trees or df.isEmpty():
        return create_small_dataframe(df.sparkSession, [], IMPORTANCE_SCHEMA)

    scored = score_forests(
        df, _build_contribution_forests(nodes, features), numeric, categorical
    )
    means = dict(
        scored.groupBy("version_id").agg(F.avg(F.abs("votes")) / n_trees).collect()
    )
    importance = {
        name: means.get(index) or 0.0 for index, name in enumerate(features, start=1)
    }
    ranked = sorted(features, key=lambda name: -round(importance[name], 9))
    rows = [
        (name, n_splits.get(name, 0), importance[name], rank)
        for rank, name in enumerate(ranked, start=1)
    ]
    return create_small_dataframe(df.sparkSession, rows, IMPORTANCE_SCHEMA)


def _build_contribution_forests(nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Build one forest per feature, numbered from 1, whose votes are that feature's contributions.

    Each forest contains the trees that split on the feature. Each node stores the feature's
    cumulative contribution along the path from the root.
    """
    parents = nodes.filter(F.isnotnull("feature")).select(
        "tree_no",
        F.explode(F.array(2 * F.col("node_no"), 2 * F.col("node_no") + 1)).alias(
            "node_no"
        ),
        F.col("feature").alias("input"),
        F.col("click_share").alias("before"),
    )
    split_contributions = nodes.join(parents, ["tree_no", "node_no"]).selectExpr(
        "tree_no", "node_no AS passed", "input", "click_share - before AS credit"
    )
    path_sums = (
        nodes.select(
            "tree_no", "node_no", F.explode(F.sequence(F.lit(0), F.lit(30))).alias("up")
        )
        .withColumn("passed", F.expr("shiftright(node_no, up)"))
        .join(split_contributions, ["tree_no", "passed"])
        .groupBy("tree_no", "node_no", "input")
        .agg(F.sum("credit").alias("credit"))
    )
    forests = nodes.join(parents.select("tree_no", "input").distinct(), "tree_no")
    updates = {
        "version_id": F.array_position(F.lit(list(features)), F.col("input")),
        "click_share": F.zeroifnull("credit"),
    }
    result = forests.join(
        path_sums, ["tree_no", "node_no", "input"], "left"
    ).withColumns(updates)
    return materialize(result.select(nodes.columns))
