"""Export a saved random forest as a node table that SQL tools can query."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clickflow.models.encoding import FeatureEncoder
from clickflow.models.package import MODEL_FOLDER
from clickflow.models.trained import load_saved_trees
from clickflow.sources.frames import create_small_dataframe

_NODE_KEY = ["tree_no", "node_no"]
_INDEXED_NODES_SCHEMA = (
    "tree_no int, node_no int, feature string, threshold double, left_indices array<int>,"
    " click_share double"
)


def export_forest_nodes(spark: SparkSession, package_path: str) -> DataFrame:
    """Convert a packaged forest to the node table read by `clickflow.models.forests.stored`.

    The table predicts the same probabilities as the packaged model. The cost is bounded by the
    forest's hyperparameters: a limited number of nodes per tree, each with at most ``max_bins``
    values.
    """
    encoder, trees = load_saved_trees(spark, f"{package_path}/{MODEL_FOLDER}")
    node_rows = [
        (tree_no, *node)
        for tree_no, tree in trees.items()
        for node in _traverse_tree(tree, encoder)
    ]
    nodes = create_small_dataframe(spark, node_rows, _INDEXED_NODES_SCHEMA)
    left_values = (
        nodes.select(
            *_NODE_KEY, F.col("feature").alias("column_name"), F.explode("left_indices")
        )
        .withColumnRenamed("col", "category_index")
        .join(encoder.vocabulary.entries, ["column_name", "category_index"])
        .groupBy(*_NODE_KEY)
        .agg(F.sort_array(F.collect_list("value")).alias("left_values"))
    )
    return nodes.join(left_values, _NODE_KEY, "left").select(
        *_NODE_KEY, "feature", "threshold", "left_values", "click_share"
    )


def _traverse_tree(
    tree: Mapping[int, Row], encoder: FeatureEncoder, node_id: int = 0, node_no: int = 1
) -> Iterator[tuple]:
    node = tree[node_id]
    click_rate = node.impurityStats[1] / (sum(node.impurityStats) or 1)
    if node.leftChild < 0:
        yield node_no, None, None, None, click_rate
        return

    feature_index = node.split.featureIndex
    children = [node.leftChild, node.rightChild]
    if feature_index < len(encoder.numeric):
        threshold = node.split.leftCategoriesOrThreshold[0]
        yield node_no, encoder.numeric[feature_index], threshold, None, click_rate
    else:
        slot = encoder.slots[feature_index - len(encoder.numeric)]
        left_indices = set(map(int, node.split.leftCategoriesOrThreshold))
        if slot.size in left_indices:
            # The node table routes unlisted values right, so invert the split and swap the children.
            left_indices, children = (
                set(range(slot.size)) - left_indices,
                children[::-1],
            )
        yield node_no, slot.column, None, sorted(
            slot.first + i for i in left_indices
        ), click_rate
    for side, child in enumerate(children):
        yield from _traverse_tree(tree, encoder, child, 2 * node_no + side)
