"""Detection of duplicate matches stored under different match ids."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions import football
from matchmart.operators.similarity import find_similar_sets


def near_duplicate_matches(
    starters: DataFrame,
    min_similarity: Fraction = Fraction("0.85"),
    min_starters: int = 11,
) -> DataFrame:
    """Return all pairs of matches with nearly the same identified starters on the same sides.

    Dates and team ids are ignored because they are often wrong in duplicates.
    """
    set_members = starters.filter(
        F.isnotnull("match_id") & football.is_identified("player_id")
    ).select(F.col("match_id").alias("set_id"), "player_id", "is_home_lineup")
    pairs = find_similar_sets(set_members, min_similarity, min_starters)
    return pairs.withColumnsRenamed({"set_a": "match_a", "set_b": "match_b"})
