"""An exact Jaccard set similarity join that uses prefix filtering to avoid comparing all pairs.

Two sufficiently similar sets must share one of their few rarest tokens (Xiao, Wang, Lin and Yu,
"Efficient similarity joins for near duplicate detection", 2008). Only these prefix tokens are joined, so a
frequent token is a join key only for sets that have nothing rarer. In that case its comparisons are split
into tiles across tasks. Sets are kept as one row per token throughout and are never collected into arrays.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.operators.ordered import with_row_number
from matchmart.operators.skew import on_both_sides, assign_comparison_tiles
from matchmart.storage.scratch import materialize, materialize_if_large

SETS_PER_TILE = 256


def find_similar_sets(
    members_df: DataFrame, threshold: Fraction, least_size: int = 1
) -> DataFrame:
    """Find all pairs of sets with at least `least_size` tokens each and a Jaccard similarity of at least `threshold`.

    Each row of `members_df` has a `set_id` and one token made up of all other columns; nulls are not allowed.
    The result has `set_a` < `set_b`, the number of `shared` tokens and the `similarity`.
    """
    token_cols = members_df.drop("set_id").columns
    members_df = materialize(members_df.distinct())
    prefix_df = materialize(
        _select_prefix_tokens(members_df, token_cols, threshold).filter(
            F.col("size") >= least_size
        )
    )
    overlaps_df = (
        _generate_candidate_pairs(prefix_df, token_cols, threshold)
        .join(members_df.withColumnRenamed("set_id", "set_a"), "set_a")
        .join(members_df.withColumnRenamed("set_id", "set_b"), ["set_b", *token_cols])
        .groupBy("set_a", "set_b", "both_sizes")
        .agg(F.count("*").alias("shared"))
    )
    intersection_size = F.col("shared")
    union_size = F.col("both_sizes") - F.col("shared")
    return overlaps_df.filter(
        _meets_ratio(intersection_size, threshold, union_size)
    ).select(
        "set_a", "set_b", "shared", (intersection_size / union_size).alias("similarity")
    )


def _meets_ratio(part: Column, min_ratio: Fraction, total: Column) -> Column:
    """Check `part / total >= min_ratio`, cross-multiplying to avoid rounding errors."""
    return part * min_ratio.denominator >= total * min_ratio.numerator


def _select_prefix_tokens(
    members_df: DataFrame, token_cols: list[str], threshold: Fraction
) -> DataFrame:
    """Select each set's prefix tokens, at least one of which must appear in any similar set.

    Each row includes the set's `size`, the number of tokens `remaining` (including this one), and a 64-bit
    `digest` of the set in which every token flips one bit.
    """
    frequencies_df = materialize_if_large(
        members_df.groupBy(*token_cols).agg(F.count("*").alias("frequency"))
    )
    ranked_df = with_row_number(
        members_df.join(frequencies_df, token_cols),
        ["set_id"],
        ["frequency", *token_cols],
        "rarity",
    )
    token_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(*token_cols), F.lit(64))
    )
    set_stats_df = members_df.groupBy("set_id").agg(
        F.count("*").alias("size"), F.bit_xor(token_bit).alias("digest")
    )
    return (
        ranked_df.join(set_stats_df, "set_id")
        .select(
            *token_cols,
            "set_id",
            "size",
            "digest",
            (F.col("size") - F.col("rarity") + 1).alias("remaining"),
        )
        .filter(_meets_ratio(F.col("remaining"), threshold, F.col("size")))
    )


def _generate_candidate_pairs(
    prefix_df: DataFrame, token_cols: list[str], threshold: Fraction
) -> DataFrame:
    """Return the pairs that share a prefix token and pass both the positional and digest filters."""
    combined_size = F.col("a.size") + F.col("b.size")
    min_overlap_ratio = threshold / (1 + threshold)
    hamming_distance = F.bit_count(F.col("a.digest").bitwiseXOR(F.col("b.digest")))
    join_conditions = [
        *[F.col(f"a.{name}") == F.col(f"b.{name}") for name in (*token_cols, "tile")],
        F.col("a.set_id") < F.col("b.set_id"),
        _meets_ratio(
            F.least("a.remaining", "b.remaining"), min_overlap_ratio, combined_size
        ),
        _meets_ratio(
            combined_size - hamming_distance, 2 * min_overlap_ratio, combined_size
        ),
    ]
    tiled_df = assign_comparison_tiles(
        on_both_sides(prefix_df), token_cols, "is_left", "set_id", SETS_PER_TILE
    )
    # Force a sort-merge join: a broadcast join would leave a hot token's comparisons in the few tasks that read it.
    pairs_df = (
        tiled_df.filter("is_left")
        .alias("a")
        .join(tiled_df.filter("NOT is_left").hint("merge").alias("b"), join_conditions)
    )
    return pairs_df.select(
        F.col("a.set_id").alias("set_a"),
        F.col("b.set_id").alias("set_b"),
        combined_size.alias("both_sizes"),
    ).distinct()
