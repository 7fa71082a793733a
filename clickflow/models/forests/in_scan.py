"""Votes of stored forests, taken as the rows are read: the trees travel, the rows stay."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clickflow.functions.sql_text import double_literal, quoted, string_literal
from clickflow.operators.joins import estimate_row_bytes
from clickflow.workspace import materialize, generate_unique_name

Tree = Mapping[int, Row]
Forests = Mapping[int, Sequence[Tree]]


def votes_by_expression(
    df: DataFrame, nodes: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Each row's ``version_id``, ``n_trees`` and ``votes``, from nested conditions in the JVM."""
    forests = _collect_forests(nodes, [*numeric, *categorical])
    aliases = {
        name: f"_input{place}" for place, name in enumerate([*numeric, *categorical])
    }

    def subtree(tree: Tree, node_no: int = 1) -> str:
        node = tree[node_no]
        if node.feature is None:
            return double_literal(node.click_share)
        if node.feature in numeric:
            test = f"{aliases[node.feature]} <= {double_literal(node.threshold)}"
        else:
            values = ", ".join(map(string_literal, _get_left_values(node)))
            test = f"{aliases[node.feature]} IN ({values})" if values else "FALSE"
        return f"IF({test}, {subtree(tree, 2 * node_no)}, {subtree(tree, 2 * node_no + 1)})"

    # Added with `+`, the trees would compile to one method too long for the JVM to optimize.
    votes = [
        F.expr(
            f"aggregate(array({', '.join(map(subtree, trees))}), 0D, (sum, vote) -> sum + vote)"
        )
        for trees in forests.values()
    ]
    inputs = df.withColumns(
        dict(zip(aliases.values(), _cast_inputs(numeric, categorical)))
    )
    return inputs.select(
        *df.columns, _explode_versions(_count_trees(forests), F.array(*votes))
    )


def votes_in_batches(
    df: DataFrame, nodes: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """The same as `votes_by_expression`, by sending whole batches of rows down each tree."""
    forests = _collect_forests(nodes, [*numeric, *categorical])
    votes = _batch_votes(forests, numeric, categorical)
    return df.select("*", _explode_versions(_count_trees(forests), votes))


def votes_in_passes(
    df: DataFrame,
    nodes: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    pass_bytes: int,
) -> DataFrame:
    """The same as `votes_in_batches`, for more trees than a task can hold at once.

    Each pass over the rows applies trees of at most ``pass_bytes`` together, or one larger tree,
    and stores the rows with their votes so far. The rows are neither multiplied nor shuffled.
    """
    key_type = nodes.select("version_id", "tree_no").schema
    tree = F.struct(*key_type.names)
    sizes = sorted(nodes.groupBy(tree).agg(F.sum(estimate_row_bytes(nodes))).collect())
    n_trees = Counter(key.version_id for key, _ in sizes)
    versions = list(n_trees)
    so_far = generate_unique_name("votes")
    rows = df.withColumn(so_far, F.array_repeat(F.lit(0.0), len(versions)))
    for first, last in _batch_key_ranges(sizes, pass_bytes):
        ends = [F.struct(*map(F.lit, key)).cast(key_type) for key in (first, last)]
        forests = _collect_forests(
            nodes.filter(tree.between(*ends)), [*numeric, *categorical]
        )
        earlier_versions = F.array_repeat(F.lit(0.0), versions.index(first.version_id))
        votes = F.concat(earlier_versions, _batch_votes(forests, numeric, categorical))
        added = F.zip_with(so_far, votes, lambda old, new: old + F.zeroifnull(new))
        rows = materialize(rows.withColumn(so_far, added))
    return rows.select("*", _explode_versions(n_trees, F.col(so_far))).drop(so_far)


def _batch_key_ranges(
    sizes: Sequence[tuple[Row, int]], limit: int
) -> Iterator[tuple[Row, Row]]:
    """The first and last key of each run of keys whose sizes add up to at most ``limit``."""
    run, used = [], 0
    for key, size in sizes:
        if run and used + size > limit:
            yield run[0], run[-1]
            run, used = [], 0
        run.append(key)
        used += size
    if run:
        yield run[0], run[-1]


def _batch_votes(
    forests: Forests, numeric: Sequence[str], categorical: Sequence[str]
) -> Column:
    """An array with the summed votes of each forest."""
    names = [*numeric, *categorical]
    codes: dict[str, dict[str, int]] = {name: {} for name in categorical}

    def subtree(tree: Tree, node_no: int = 1) -> float | tuple:
        node = tree[node_no]
        if node.feature is None:
            return node.click_share
        if node.feature in numeric:
            # As in SQL, no number is at most null and every number is at most NaN.
            test = (
                math.nan
                if node.threshold is None
                else float(np.fmin(node.threshold, math.inf))
            )
        else:
            known = codes[node.feature]
            left_codes = [
                known.setdefault(value, len(known)) for value in _get_left_values(node)
            ]
            test = np.array(left_codes, dtype=np.intp)
        return (
            node.feature,
            test,
            subtree(tree, 2 * node_no),
            subtree(tree, 2 * node_no + 1),
        )

    versions = [[subtree(tree) for tree in trees] for trees in forests.values()]

    @F.arrow_udf("array<double>")
    def vote(*columns: pa.Array) -> pa.Array:
        values = {}
        for name, column in zip(names, columns):
            if name in codes:
                column = pc.index_in(
                    column, pa.array(codes[name], column.type)
                ).fill_null(-1)
            values[name] = column.to_numpy(zero_copy_only=False)

        def descend(node: float | tuple, rows: np.ndarray, votes: np.ndarray) -> None:
            if isinstance(node, float):
                votes[rows] += node
            elif len(rows):
                name, test, left, right = node
                if name in codes:
                    listed = np.zeros(len(codes[name]) + 1, dtype=bool)
                    listed[test] = True
                    goes_left = listed.take(values[name].take(rows))
                else:
                    goes_left = values[name].take(rows) <= test
                descend(left, rows.compress(goes_left), votes)
                descend(right, rows.compress(~goes_left), votes)

        every_row = np.arange(len(columns[0]))
        totals = np.zeros((len(versions), len(every_row)))
        for trees, votes in zip(versions, totals):
            for root in trees:
                descend(root, every_row, votes)
        starts = np.arange(len(every_row) + 1, dtype=np.int32) * len(versions)
        return pa.ListArray.from_arrays(starts, totals.T.ravel())

    return vote(*_cast_inputs(numeric, categorical))


def _collect_forests(nodes: DataFrame, inputs: Sequence[str]) -> Forests:
    forests = defaultdict(lambda: defaultdict(dict))
    for node in nodes.collect():
        if node.feature is not None and node.feature not in inputs:
            raise ValueError(
                f"A stored tree tests {node.feature}, which is not a model input."
            )
        forests[node.version_id][node.tree_no][node.node_no] = node
    return {
        version: [own[n] for n in sorted(own)]
        for version, own in sorted(forests.items())
    }


def _get_left_values(node: Row) -> list[str]:
    return [value for value in node.left_values or () if value is not None]


def _cast_inputs(numeric: Sequence[str], categorical: Sequence[str]) -> list[Column]:
    numbers = [F.expr(f"DOUBLE({quoted(name)})") for name in numeric]
    return numbers + [F.expr(f"STRING({quoted(name)})") for name in categorical]


def _count_trees(forests: Forests) -> dict[int, int]:
    return {version: len(trees) for version, trees in forests.items()}


def _explode_versions(n_trees: Mapping[int, int], votes: Column) -> Column:
    zipped = F.arrays_zip(F.lit(list(n_trees)), F.lit(list(n_trees.values())), votes)
    return F.inline(
        zipped.cast("array<struct<version_id: bigint, n_trees: int, votes: double>>")
    )
