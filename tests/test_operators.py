"""Tests for the generic operators against brute-force reference implementations."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col, expr

from tests.builders import make_df, rows
from tillstream.operators import checks
from tillstream.operators.absorption import absorption_probabilities
from tillstream.operators.components import connected_components
from tillstream.operators.joins import as_of_join
from tillstream.operators.pairs import frequent_pairs
from tillstream.operators.pruning import build_range_filter
from tillstream.operators.quantiles import exact_percentiles
from tillstream.operators.sequences import (
    HOT_KEY_SETTING,
    SLICE_COLUMN,
    last_non_null_before,
    with_preceding_aggregates,
    max_before,
    slice_hot_keys,
    sum_before,
    with_slice,
)

SLICING_STRATEGIES = {
    "whole": lambda df: df,
    "by_position": lambda df: with_slice(df, "position", 7),
    "hot_keys": lambda df: slice_hot_keys(df, "key", ["position"]),
}


@pytest.mark.parametrize("slicing", SLICING_STRATEGIES)
def test_preceding_aggregates_are_independent_of_slicing_strategy(
    spark, configure, slicing
):
    configure({HOT_KEY_SETTING: "40"})
    rng, positions = Random(1), range(-150, 150)
    keys = [rng.choice([0, 0, 1, rng.randint(2, 30)]) for _ in positions]
    values = [
        None if 0 < p < 90 or p % 3 == 0 else rng.randint(-9, 9) for p in positions
    ]
    df = SLICING_STRATEGIES[slicing](
        make_df(spark, key=keys, position=list(positions), value=values)
    )
    aggregates = {
        "last": last_non_null_before("value"),
        "sum": sum_before("value"),
        "max": max_before("value"),
    }

    expected, history_by_key = [], {}
    for key, position, value in zip(keys, positions, values):
        history = history_by_key.setdefault(key, [])
        expected.append(
            (
                position,
                *((history[-1], sum(history), max(history)) if history else [None] * 3),
            )
        )
        history += [] if value is None else [value]
    result_df = with_preceding_aggregates(df, ["key"], ["position"], **aggregates)
    assert rows(result_df, "position", *aggregates) == expected


def test_duplicate_hot_key_rows_are_distributed_across_slices(spark, configure):
    configure({HOT_KEY_SETTING: "1000"})
    ids_df = spark.range(24_000, numPartitions=8)
    skewed_df = ids_df.selectExpr("if(id % 3 = 0, 0, id) AS key", "1 AS at")
    hot_key_df = slice_hot_keys(skewed_df, "key", ["at"]).where("key = 0")
    slice_sizes = [size for _, size in rows(hot_key_df.groupBy(SLICE_COLUMN).count())]
    assert sum(slice_sizes) == 8_000
    assert max(slice_sizes) <= 2_000


@pytest.mark.parametrize("hot_rows", ["5", "100000"])
def test_as_of_join_matches_latest_version_at_or_before_event_time(
    spark, configure, hot_rows
):
    configure({HOT_KEY_SETTING: hot_rows})
    rng = Random(2)
    versions = [
        (rng.randint(1, 3), rng.randint(5, 20), n, n % 4 or None) for n in range(40)
    ]
    facts = [(n, rng.choice([None, 1, 1, 2, 9]), n % 25 or None) for n in range(120)]
    joined_df = as_of_join(
        spark.createDataFrame(facts, "id int, key int, at int"),
        spark.createDataFrame(versions, "key int, since int, tie int, price int"),
        "key",
        "at",
        ["since", "tie"],
    )

    def get_price_as_of(key, event_time):
        candidates = [
            v
            for v in versions
            if v[0] == key and event_time is not None and v[1] <= event_time
        ]
        return max(candidates)[3] if candidates else None

    assert rows(joined_df, "id", "price") == [
        (n, get_price_as_of(key, event_time)) for n, key, event_time in facts
    ]


def test_percentiles_are_exact(spark):
    rng = Random(3)
    groups = {
        n: sorted(rng.randint(-9, 9) * 70_000 for _ in range(n)) for n in (1, 2, 10, 99)
    }
    df = make_df(
        spark, key=[n for n in groups for _ in range(n)], value=sum(groups.values(), [])
    )
    percentiles = {"low": 1, "median": 50, "high": 90, "top": 100}
    assert rows(exact_percentiles(df, ["key"], "value", percentiles)) == [
        (
            n,
            *(
                values[math.ceil(n * percentile / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for n, values in groups.items()
    ]


def test_connected_components_of_chains_stars_and_cycles(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "8"})
    nodes = Random(4).sample(range(-(2**40), 2**40), 160)
    chain = nodes[:100]
    star = nodes[100:150]
    cycle = nodes[150:159]
    edges = [*zip(chain, chain[1:]), *((max(star), node) for node in star)]
    edges += [*zip(cycle, [*cycle[1:], cycle[0]]), (nodes[-1], nodes[-1]), *edges[:5]]
    sources, targets = zip(*edges)
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in sorted(component)[1:]
    ]
    assert rows(
        connected_components(make_df(spark, one=sources, other=targets))
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("minimum", "large_basket"), [(3, 1000), (3, 4), (2, 4), (1, 4)]
)
def test_frequent_pairs_are_counted_exactly(spark, minimum, large_basket):
    rng = Random(5)
    baskets = [
        rng.sample(range(40), size) for size in [40, 35, 20, 12, 9, *[1, 2, 3, 5] * 15]
    ]
    basket_ids, item_ids = zip(
        *((n, item) for n, items in enumerate(baskets) for item in items)
    )
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    result_df = frequent_pairs(
        make_df(spark, basket=basket_ids, item=item_ids), minimum, large_basket
    )
    assert rows(result_df) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= minimum
    )


def test_frequent_pairs_avoids_row_explosion_for_large_baskets(spark):
    """Enumerating all pairs in the two full-catalogue baskets would produce 40 billion rows."""
    basket_expr = "explode(array(-1, -2, id DIV 2)) AS basket"
    pairs_df = frequent_pairs(
        spark.range(200_000).selectExpr(basket_expr, "id AS item"), 3
    )
    summary_df = pairs_df.groupBy(
        expr("item_b - item_a AS distance"), "baskets"
    ).count()
    assert rows(summary_df) == [(1, 3, 100_000)]


def test_absorption_probabilities_with_cycles_and_dead_ends(spark):
    transitions = [
        *(
            ("new", "paid", 3),
            ("new", "lost", 1),
            ("paid", "won", 9_999),
            ("paid", "new", 1),
        ),
        *(("odd", "won", 1), ("odd", "left", 1), ("odd", "stuck", 2)),
        *(("left", "right", 1), ("right", "left", 1)),
    ]
    sources, targets, counts = zip(*transitions)
    transitions_df = make_df(spark, source=sources, target=targets, count=counts)
    result_df = absorption_probabilities(
        transitions_df, {"p_won": "won", "p_lost": "lost"}
    )
    probs_by_state = {state: probs for state, *probs in rows(result_df)}
    p_lost = 0.25 / (1 - 0.75 * 0.0001)
    assert probs_by_state["new"] == pytest.approx([1 - p_lost, p_lost], abs=1e-12)
    assert probs_by_state["paid"] == pytest.approx(
        [1 - 0.0001 * p_lost, 0.0001 * p_lost], abs=1e-12
    )
    assert (probs_by_state["odd"], probs_by_state["left"]) == ([0.25, 0], [0, 0])


def test_absorption_probabilities_for_long_cycle_with_low_exit_probability(spark):
    states_df = spark.range(2_500)
    cycle_df = states_df.selectExpr(
        "string(id) source", "string((id + 1) % 2500) target", "9999 count"
    )
    exits_df = states_df.selectExpr(
        "string(id) source", "if(id % 2 = 0, 'won', 'lost') target", "1 count"
    )
    result_df = absorption_probabilities(
        cycle_df.union(exits_df), {"p_won": "won", "p_lost": "lost"}
    )
    p_nearest_outcome = 1 / 1.9999
    assert result_df.count() == 2_500
    for state, *probs in rows(result_df):
        assert probs[int(state) % 2] == pytest.approx(p_nearest_outcome, abs=1e-10)
        assert sum(probs) == pytest.approx(1, abs=1e-12)


def test_range_filter_matches_batch_keys_and_excludes_distant_values(spark):
    batch_ids = [None, -(2**63), 7, 123_456, *range(990_000, 1_000_000, 7), 2**63 - 1]
    range_filter = build_range_filter(make_df(spark, id=batch_ids), "id", margin=1)
    assert (
        make_df(spark, id=batch_ids).where(range_filter).count() == len(batch_ids) - 1
    )
    matched_ids = [value for (value,) in rows(spark.range(989_999).where(range_filter))]
    assert matched_ids == [6, 7, 8, 123_455, 123_456, 123_457]
    assert spark.range(9).where(build_range_filter(spark.range(0), "id")).isEmpty()


def test_all_hot_keys_are_sliced_at_high_cardinality(spark, configure):
    configure({HOT_KEY_SETTING: "2"})
    df = spark.range(36_000).selectExpr("id % 12000 AS key", "id")
    assert (
        slice_hot_keys(df, "key", ["id"]).where(col(SLICE_COLUMN) >= 0).count()
        == 36_000
    )


def test_each_check_type_reports_violations(spark):
    tables = {
        "child": make_df(
            spark,
            id=[1, 1, 1, 2, 3, 4, None, None],
            parent_id=[7, 9, 9, None, None, 7, 7, 7],
            kind=["it's", "b", "b", "gone", None, "it's", "it's", "it's"],
        ),
        "parent": make_df(spark, parent_id=[7, 7, 8, None]),
    }
    suite = [
        checks.accepted_values("child", "kind", ["it's"]),
        checks.not_null("child", "parent_id", "id", exempt="kind = 'gone'"),
        checks.row_check("child", "id", "positive", "id > 0"),
        checks.relationships("child", "parent_id", "parent"),
        checks.unique("child", "id"),
    ]
    report_df = checks.run_checks(tables, suite)
    assert rows(
        report_df, "check_name", "model_rows", "failures", "blocking_failures"
    ) == [
        ("accepted_values", 8, 2, 2),
        ("not_null", 8, 2, 1),
        ("positive", 8, 0, 0),
        ("relationships", 8, 2, 2),
        ("unique", 8, 1, 1),
    ]
    assert rows(
        checks.find_failing_values(tables, suite), "check_name", "offender", "row_count"
    ) == [
        ("accepted_values", "b", 2),
        ("accepted_values", "gone", 1),
        ("not_null", "2", 1),
        ("not_null", "3", 1),
        ("relationships", "9", 2),
        ("unique", "1", 3),
    ]
