"""Sample a training mixture whose tokens follow target weights by domain, language and source.

The token budget is allocated top-down. Each node splits its budget among its children by weight,
and any child's shortfall is redistributed to its siblings. A shortfall reaches the parent's
siblings only if the whole branch is exhausted. Each leaf then samples its documents in a seeded
order per epoch, stopping at the token where its budget runs out.

A null domain, language or source maps to the `unknown` node. Documents with no tokens, including
null texts, are never sampled. Rows with the same id and text share a sort key and are sampled
together; at the budget cutoff they split the remaining tokens equally, rounded down. A document
longer than its leaf's budget is partially sampled, and empty input returns no rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from leadmart.functions.text import ColumnOrName, as_column
from leadmart.llm import batches, documents
from leadmart.operators.joins import join_dimension
from leadmart.operators.lineage import scratch_table

LEVELS = ("domain", "lang", "source")
ANY = "*"
UNKNOWN = "unknown"


@dataclass(frozen=True)
class Recipe:
    """Configuration for a training mixture.

    `weights` maps node paths, such as `("web",)` or `("web", "en")`, to weights relative to their
    siblings. `ANY` is a wildcard, and the matching path with the fewest wildcards takes precedence.
    The default weight is 1, and a weight of 0 excludes the branch. `total_tokens` defaults to the
    size of the corpus. Each document is sampled at most `max_epochs` times.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    total_tokens: int | None = None
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        if (
            min([self.total_tokens or 0, self.max_epochs - 1, *self.weights.values()])
            < 0
        ):
            raise ValueError(
                "Weights and tokens cannot be negative, nor can epochs be below 1."
            )
        if not all(1 <= len(path) <= len(LEVELS) for path in self.weights):
            raise ValueError(
                f"A path names a node by {', '.join(LEVELS)}, from the top."
            )

    def weight_at(self, depth: int) -> Column:
        """Return the weight of the node identified by a row's first `depth` levels."""
        weight = lit(1.0)
        paths = [path for path in self.weights if len(path) == depth]
        for path in sorted(paths, key=lambda path: -path.count(ANY)):
            conditions = [
                col(LEVELS[i]) == name for i, name in enumerate(path) if name != ANY
            ]
            matches = reduce(lambda a, b: a & b, conditions, lit(True))
            weight = when(matches, float(self.weights[path])).otherwise(weight)
        return weight


def count_words(text: ColumnOrName = "text") -> Column:
    """Count the words in a text column, splitting on ASCII whitespace."""
    return documents.make_text_udf(_word_counts, "n long")(
        documents.text_or_empty(text)
    )["n"]


def mix_sources(
    docs: DataFrame,
    recipe: Recipe,
    domain: ColumnOrName,
    tokens: ColumnOrName | None = None,
) -> DataFrame:
    """Return one row for each time a document is sampled, without shuffling the texts.

    `tokens` is each document's length and defaults to its word count. These columns are added,
    replacing any with the same name: `domain`, `epoch` (zero-based), `shuffle_key` (the sort key
    within a leaf and epoch), `n_tokens`, and `tokens_taken` (below `n_tokens` only at a cutoff).
    """
    level_cols = zip(LEVELS, (domain, "lang", "source"), strict=True)
    token_count = count_words() if tokens is None else as_column(tokens).cast("long")
    keyed_docs = docs.select(
        struct("*").alias("doc"),
        *(
            coalesce(as_column(c).cast("string"), lit(UNKNOWN)).alias(n)
            for n, c in level_cols
        ),
        xxhash64(col("doc_id").cast("long"), documents.text_or_empty()).alias(
            "identity"
        ),
        greatest(token_count, lit(0)).alias("n_tokens"),
    )
    doc_sizes = scratch_table(keyed_docs.drop("doc"))
    leaves = scratch_table(
        doc_sizes.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("supply"))
    )
    cutoffs = _find_sampling_cutoffs(
        doc_sizes, allocate_leaf_budgets(leaves, recipe), recipe.seed
    )

    before_cutoff = (col("epoch") < col("last_epoch")) | (
        col("shuffle_key") < col("last_key")
    )
    tokens_taken = when(before_cutoff, col("n_tokens")).when(
        col("shuffle_key") == col("last_key"), col("last_tokens")
    )
    added_cols = ("domain", "epoch", "shuffle_key", "n_tokens", "tokens_taken")
    return (
        join_dimension(keyed_docs, cutoffs, LEVELS, "inner")
        .withColumn("epoch", explode(sequence(lit(0), "last_epoch")))
        .withColumn("shuffle_key", _shuffle_key(recipe.seed, "epoch"))
        .withColumn("tokens_taken", tokens_taken)
        .where("tokens_taken > 0")
        .select(col("doc").dropFields(*added_cols).alias("doc"), *added_cols)
        .select("doc.*", *added_cols)
    )


def allocate_leaf_budgets(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """Allocate a token `budget` to each leaf (keyed by `LEVELS`) with positive weight and `supply`.

    The budgets sum to the recipe's total or the leaves' combined capacity, whichever is smaller.
    """
    total_tokens = recipe.total_tokens
    if total_tokens is None:
        total_tokens = leaves.agg(F.sum("supply")).first()[0] or 0
    depths = range(1, len(LEVELS) + 1)
    leaves = leaves.where(least("supply", *map(recipe.weight_at, depths)) > 0)

    nodes = None
    for depth in depths:
        parent_cols = LEVELS[: depth - 1]
        path_cols = LEVELS[:depth]
        children = leaves.groupBy(*path_cols).agg(F.sum("supply").alias("supply"))
        if parent_cols:
            children = join_dimension(
                children, nodes.select(*parent_cols, "budget"), parent_cols, "inner"
            )
        else:
            children = children.withColumn("budget", lit(total_tokens).cast("long"))
        constraints = {
            "weight": recipe.weight_at(depth),
            "limit": col("supply") * recipe.max_epochs,
        }
        nodes = _allocate_sibling_budgets(children.withColumns(constraints), path_cols)
    return nodes


def _allocate_sibling_budgets(nodes: DataFrame, path_cols: Sequence[str]) -> DataFrame:
    """Split each parent's `budget` among its children using weighted water-filling.

    Children are ordered by `limit / weight`. A child gets its full limit if that fits within its
    weighted share of the remaining budget. The others split the remainder by weight, with rounding
    applied to the running totals.
    """
    weight = col("weight")
    limit = col("limit")
    budget = col("budget")
    siblings = Window.partitionBy(*path_cols[:-1])
    ordered_siblings = siblings.orderBy(limit / weight, path_cols[-1])
    running_window = ordered_siblings.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    remaining_tokens = budget - F.sum(limit).over(running_window) + limit
    remaining_weight = (
        F.sum(weight).over(siblings) - F.sum(weight).over(running_window) + weight
    )
    is_capped = col("runs_dry")
    uncapped_budget = budget - F.sum(when(is_capped, limit).otherwise(0)).over(siblings)
    uncapped_weight = F.sum(when(is_capped, 0.0).otherwise(weight))
    cumulative_share = F.round(
        uncapped_budget
        * try_divide(
            uncapped_weight.over(running_window), uncapped_weight.over(siblings)
        )
    )
    share = least(col("dealt") - lag("dealt", 1, 0).over(ordered_siblings), limit)
    return (
        nodes.withColumn(
            "runs_dry", limit * remaining_weight <= remaining_tokens * weight
        )
        .withColumn("dealt", cumulative_share.cast("long"))
        .select(
            *path_cols,
            "supply",
            when(is_capped, limit).otherwise(share).alias("budget"),
        )
    )


def _find_sampling_cutoffs(
    doc_sizes: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Find each leaf's cutoff: `last_epoch`, its `last_key`, and the `last_tokens` to take there.

    A leaf of n documents is split into sqrt(n) key ranges. Running totals locate the cutoff range
    first and then the document within it, so no task sorts more than about sqrt(n) rows of a leaf.
    """
    range_counts = doc_sizes.groupBy(*LEVELS).agg(
        ceil(sqrt(count("*"))).alias("n_ranges")
    )
    epoch_cols = {
        "last_epoch": expr("int(budget div supply)"),
        "rest": expr("budget % supply"),
    }
    sampling_plans = scratch_table(
        budgets.withColumns(epoch_cols).join(range_counts, list(LEVELS))
    )
    key_range = floor(col("last_key") / 2.0**64 * col("n_ranges"))
    keyed_sizes = (
        join_dimension(doc_sizes, sampling_plans, LEVELS, "inner")
        .withColumn("last_key", _shuffle_key(seed, "last_epoch"))
        .withColumn("key_range", key_range)
    )
    cutoff_ranges = scratch_table(
        _find_budget_cutoff(keyed_sizes, "key_range").drop("last_epoch", "ties")
    )
    candidates = join_dimension(
        keyed_sizes.drop("rest"), cutoff_ranges, [*LEVELS, "key_range"], "inner"
    )
    last_tokens = expr("rest div ties").alias("last_tokens")
    cutoffs = _find_budget_cutoff(candidates, "last_key")
    return scratch_table(cutoffs.select(*LEVELS, "last_epoch", "last_key", last_tokens))


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find each leaf's first `order_col` value where the running token total exceeds `rest`.

    In the result, `rest` is the budget remaining for that value.
    """
    totals = df.groupBy(*LEVELS, "last_epoch", "rest", order_col).agg(
        F.sum("n_tokens").alias("tokens"), count("*").alias("ties")
    )
    prior_tokens = F.sum("tokens").over(
        Window.partitionBy(*LEVELS).orderBy(order_col)
    ) - col("tokens")
    remaining_budgets = totals.withColumn("rest", col("rest") - prior_tokens)
    return remaining_budgets.where("rest >= 0 AND rest < tokens").drop("tokens")


def _shuffle_key(seed: int, epoch_col: str) -> Column:
    return xxhash64(lit(seed).cast("long"), epoch_col, "identity")


def _word_counts(texts: pa.Array) -> dict:
    return {"n": batches.list_lengths(batches.split_words(texts))}
