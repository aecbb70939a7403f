"""Bitmap filters that select or exclude rows of a large table by id without shuffling it.

Ids are hashed into a bitmap of bounded size, so it can be broadcast regardless of the number of
ids. Hash collisions cause false positives, which are consistent across all tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit

# A prime, so that ids with a common stride still spread over all bits.
BITMAP_BITS = 67_108_859


def build_id_bitmap(df: DataFrame, key: str) -> DataFrame:
    """Build a bitmap of an integer column's values, with one row per non-zero 64-bit word."""
    word_index, mask = _word_index_and_mask(key)
    return df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))


def filter_by_bitmaps(df: DataFrame, bitmaps: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows in which at least one id column matches its bitmap."""
    return _flag_bitmap_matches(df, bitmaps).where("_marked").drop("_marked")


def exclude_by_bitmaps(df: DataFrame, bitmaps: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows that match no bitmap, the complement of `filter_by_bitmaps`."""
    return _flag_bitmap_matches(df, bitmaps).where("NOT _marked").drop("_marked")


def _flag_bitmap_matches(df: DataFrame, bitmaps: Mapping[str, DataFrame]) -> DataFrame:
    flagged_df = df.withColumn("_marked", lit(False))
    for key, bitmap_df in bitmaps.items():
        word_index, mask = _word_index_and_mask(key)
        is_match = col("_marked") | (expr("coalesce(_bits, 0)").bitwiseAND(mask) != 0)
        joined_df = flagged_df.join(
            broadcast(bitmap_df), word_index == col("_word"), "left"
        )
        flagged_df = joined_df.select(*df.columns, is_match.alias("_marked"))
    return flagged_df


def _word_index_and_mask(key: str) -> tuple[Column, Column]:
    bit_index = f"pmod(coalesce({key}, 0), {BITMAP_BITS})"
    return expr(f"{bit_index} div 64"), expr(f"shiftleft(1L, int({bit_index} % 64))")
