"""Test the generic operators against pure Python reference implementations."""

import itertools
import math
import random
import re
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from leadmart.operators import sizing, timeline
from leadmart.operators.as_of import join_as_of
from leadmart.operators.graphs import connected_components
from leadmart.operators.joins import flag_key_exists, join_dimension
from leadmart.operators.lineage import materialize, scratch_table
from leadmart.operators.quantiles import exact_quantiles
from leadmart.operators.similar_text import join_similar, join_similar_endings
from leadmart.operators.sizing import TooManyRowsError, collect_at_most, create_local_df
from leadmart.operators.timeline import RANGE_COLUMN, Timeline
from leadmart.operators.walks import find_reachable_nodes
from tests.support import (
    assert_same_rows,
    collect_dicts,
    get_executed_plan,
    settings,
    collect_tuples,
)


@pytest.fixture
def histories(spark):
    """Build skewed (key, position, value) rows. One hot key has half of them, in a narrow time range."""
    rng = random.Random(0)
    keys = ["hot"] * 1500 + [f"k{rng.randrange(300)}" for _ in range(1500)]
    rows = [
        (
            key,
            index if key == "hot" else index * 1000,
            rng.choice([None, None, *range(50)]),
        )
        for index, key in enumerate(keys)
    ]
    # A long run of nulls forces the previous-value lookup to span several ranges.
    rows[200:700] = [(key, position, None) for key, position, _ in rows[200:700]]
    return rows, create_local_df(spark, rows, "key string, position bigint, value int")


def test_running_aggregates_span_hot_key_ranges(histories):
    rows, df = histories
    expected = []
    for _, group in itertools.groupby(
        sorted(rows, key=lambda row: row[:2]), lambda row: row[0]
    ):
        key_rows = list(group)
        for index, (key, position, _) in enumerate(key_rows):
            prior_values = [
                value for _, _, value in key_rows[:index] if value is not None
            ] or [None]
            next_position = (
                key_rows[index + 1][1] if index + 1 < len(key_rows) else None
            )
            count_after = len(key_rows) - index - 1
            expected.append(
                (
                    key,
                    position,
                    prior_values[-1],
                    max(prior_values),
                    next_position,
                    index,
                    count_after,
                )
            )

    aggregates = {
        "last": timeline.previous("value"),
        "highest": timeline.max_before("value"),
        "upcoming": timeline.following("position"),
        "before": timeline.count_before(),
        "after": timeline.count_after(),
    }
    unsplit_timeline = Timeline("key", ["position"], df)
    split_timeline = Timeline.of(df, "key", ["position"])
    for variant in (unsplit_timeline, split_timeline):
        assert (
            collect_tuples(
                variant.scan(**aggregates).rows(), "key", "position", *aggregates
            )
            == expected
        )


def test_hot_key_is_split_into_task_sized_ranges(histories):
    rows, df = histories
    range_counts_df = (
        Timeline.of(df, "key", ["position"]).hot.groupBy("key", RANGE_COLUMN).count()
    )
    [(key, max_range_size)] = collect_tuples(
        range_counts_df.groupBy("key").agg(F.max("count"))
    )
    assert key == "hot" and max_range_size < len(rows) / 8


def test_deduplicates_tied_rows_by_highest_value(spark, histories):
    rows, df = histories
    duplicates_df = spark.range(3000).selectExpr(
        "'hot' AS key", "7L AS position", "int(id % 90) AS value"
    )
    df = df.union(duplicates_df).union(df.withColumn("value", col("value") - 1))
    deduped_timeline = Timeline.of(df, "key", ["position"], keep_highest="value")
    assert re.search(
        "WindowGroupLimit .*Partial", get_executed_plan(deduped_timeline.hot)
    )
    assert collect_tuples(deduped_timeline.rows()) == sorted(
        [*rows[:7], ("hot", 7, 89), *rows[8:]]
    )


def test_as_of_join_finds_the_latest_state_at_or_before_each_event(spark, histories):
    rows, df = histories
    events = [("hot", position) for position in [-1, None, 7, *range(0, 1600, 7)]]
    events += [(None, 5), ("stranger", 5), *((f"k{n}", 2_200_000) for n in range(50))]
    expected = [
        (
            max(
                (
                    state_pos
                    for state_key, state_pos, _ in rows
                    if state_key == key and state_pos <= position
                ),
                default=None,
            )
            if position is not None
            else None
        )
        for key, position in events
    ]
    indexed_events = [(index, *event) for index, event in enumerate(events)]
    joined_df = join_as_of(
        create_local_df(
            spark, indexed_events, "number int, key string, position bigint"
        ),
        df.selectExpr(
            "*", "explode(array(1, 2, 0)) AS seq", "position + seq - 2 AS since"
        ),
        key="key",
        position="position",
        state="since",
        tie_breaker="seq",
    )
    assert collect_tuples(joined_df, "number", "since") == list(enumerate(expected))


def test_connected_components_match_reference_implementation(spark):
    rng = random.Random(0)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(220)]
    edges += [
        (5, 5),
        edges[0],
        edges[1][::-1],
        *((1000, leaf) for leaf in range(1001, 1100)),
    ]
    expected = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected |= dict.fromkeys(merged, merged)

    actual = defaultdict(set)
    for node, component in collect_tuples(
        connected_components(create_local_df(spark, edges, "a int, b int"))
    ):
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, expected.values())
    )


def test_long_chain_forms_single_component(spark):
    edges_df = spark.range(20_000).selectExpr("id AS a", "id + 1 AS b")
    assert collect_tuples(
        connected_components(edges_df).groupBy("component").count(), "count"
    ) == [(20_001,)]


def test_traversal_stops_at_terminal_nodes_and_cycles(spark):
    rng = random.Random(0)
    edges = [
        (0, node, node - 1 if node > 1 else None, node == 290) for node in range(1, 300)
    ]
    for group in range(1, 40):
        nodes = range(group * 1000, group * 1000 + rng.randrange(1, 12))
        start = rng.choice([None, *nodes])
        edges += [
            (group, node, rng.choice([None, *nodes]), node == start) for node in nodes
        ]

    successors = {node: next_node for _, node, next_node, _ in edges}
    expected = set()
    for node in (node for _, node, _, is_start in edges if is_start):
        while node is not None and node not in expected:
            expected.add(node)
            node = successors[node]

    edges_df = create_local_df(
        spark, edges, "group int, node int, next int, is_start boolean"
    )
    assert collect_tuples(find_reachable_nodes(edges_df)) == list(zip(sorted(expected)))


def test_quantiles_are_exact(spark):
    rng = random.Random(0)
    groups = {
        "spread": [rng.lognormvariate(9, 1) for _ in range(3000)],
        "tied": [rng.choice([-1.0, -0.0, 0.0, 0.0, 5.0]) for _ in range(1000)],
        "ten": list(map(float, range(10))),
        None: [3.5],
    }
    percentiles = {"p10": 10, "p50": 50, "p90": 90, "top": 100}
    expected = [
        {"key": key, "count": len(values), "mean": sum(values) / len(values)}
        | {
            name: sorted(values)[math.ceil(len(values) * percentile / 100) - 1]
            for name, percentile in percentiles.items()
        }
        for key, values in groups.items()
    ]
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_local_df(spark, rows, "key string, value double")
    assert_same_rows(
        collect_dicts(exact_quantiles(df, ["key"], "value", percentiles)), expected
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize(
    ("join", "limit"), [(join_similar, 1), (join_similar, 3), (join_similar_endings, 2)]
)
def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark, join, limit):
    rng = random.Random(limit)
    texts, names = (
        {"".join(rng.choices("abé\U0001f697", k=rng.randrange(11))) for _ in range(150)}
        | {"".join(rng.choices("xy", k=rng.randrange(9, 15))) for _ in range(100)}
        for _ in range(2)
    )
    distances = (
        (text, name, edit_distance(text, name)) for text in texts for name in names
    )
    pairs_df = join(
        create_local_df(spark, zip(texts), "text string"),
        "text",
        create_local_df(spark, zip(names), "name string"),
        "name",
        limit,
    )
    assert set(collect_tuples(pairs_df)) == {
        pair for pair in distances if pair[2] <= limit
    }


def test_uses_skew_join_when_dimension_is_too_large_to_broadcast(spark, monkeypatch):
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id"
    )
    dimension_df = spark.range(50_000).groupBy(col("id").alias("key")).count()
    broadcast_join_df = join_dimension(facts_df, dimension_df, ["key"])
    assert "BroadcastHashJoin" in get_executed_plan(broadcast_join_df)

    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 1000)
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, low_threshold_conf):
        shuffle_join_df = join_dimension(facts_df, dimension_df, ["key"])
        plan = get_executed_plan(shuffle_join_df)
    assert "skew=true" in plan and "Broadcast" not in plan
    assert collect_tuples(shuffle_join_df) == collect_tuples(broadcast_join_df)


def test_flag_key_exists_does_not_duplicate_rows(spark):
    facts_df = create_local_df(spark, [("a",), ("b",), (None,)], "key string")
    lookup_df = create_local_df(spark, [("a",), ("a",), (None,)], "key string")
    flagged_df = flag_key_exists(facts_df, lookup_df, "key", "known")
    assert collect_tuples(flagged_df) == [(None, False), ("a", True), ("b", False)]


@pytest.mark.parametrize("keep", [materialize, scratch_table])
def test_intermediate_results_are_written_to_checkpoint_dir(spark, keep):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("part-*"))
    materialized_df = keep(
        spark.range(3).selectExpr(
            "java_method('java.util.UUID', 'randomUUID') AS token"
        )
    )
    assert set(checkpoint_dir.rglob("part-*")) - files_before
    assert collect_tuples(materialized_df) == collect_tuples(
        materialized_df.select("token")
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "things")) == 3
    with pytest.raises(TooManyRowsError, match="more than 2 things"):
        collect_at_most(spark.range(3), 2, "things")
