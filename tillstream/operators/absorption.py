"""Absorption probabilities of a Markov chain defined by transition counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from tillstream.storage.scratch import materialize

# Counts are bigints, so a transition out of a cycle has probability at least 2**-_MAX_DOUBLINGS.
_MAX_DOUBLINGS = 70
_TOLERANCE = 1e-12


def absorption_probabilities(
    transitions_df: DataFrame, absorbing_states: Mapping[str, str]
) -> DataFrame:
    """Compute the probability of reaching each absorbing state from each `source` state.

    `transitions_df` has `source`, `target` and `count` columns and must contain no transitions out
    of an absorbing state. `absorbing_states` maps output column names to absorbing states.

    The transition matrix is squared until it converges. Each iteration doubles the number of
    steps, so even a cycle with an exit probability of 1 in 10,000 needs only about 20 iterations.
    """
    is_absorbing = col("target").isin(*absorbing_states.values())
    matrix_df = _normalize_probabilities(
        transitions_df.selectExpr("source", "target", "double(count) AS share")
    )
    for _ in range(_MAX_DOUBLINGS):
        matrix_df = materialize(
            _normalize_probabilities(_square_transition_matrix(matrix_df))
        )
        if matrix_df.where(
            is_absorbing & expr(f"gain > {_TOLERANCE} * share")
        ).isEmpty():
            break
    agg_exprs = (
        F.sum(when(col("target") == state, col("share")).otherwise(0.0)).alias(name)
        for name, state in absorbing_states.items()
    )
    return matrix_df.groupBy("source").agg(*agg_exprs)


def _square_transition_matrix(matrix_df: DataFrame) -> DataFrame:
    """Square the transition matrix, doubling the number of steps it covers.

    `gain` is the probability mass that reaches the target during the second half of those steps.
    """
    next_hop_df = matrix_df.selectExpr(
        "source AS target", "target AS end", "share AS onward"
    )
    return (
        matrix_df.join(next_hop_df, "target", "left")
        .groupBy("source", coalesce("end", "target").alias("target"))
        .agg(
            expr("sum(share * coalesce(onward, 1)) AS share"),
            expr("sum(share * onward) AS gain"),
        )
        .where("share > 0")
    )


def _normalize_probabilities(matrix_df: DataFrame) -> DataFrame:
    """Rescale each source state's probabilities to sum to 1.

    This also prevents rounding errors from doubling with each iteration.
    """
    total = F.sum("share").over(Window.partitionBy("source"))
    return matrix_df.withColumn("share", col("share") / total)
