"""Entity resolution for referee names.

Spellings that differ only in case, accents, spaces or a country after a comma normalize to the same name.
A name with an initial is then mapped to its full form, and a name one letter away from a much more frequent
name is mapped to that name, but only if there is exactly one candidate. Candidates are searched for in the
same league first, then across all leagues. Full names of similar frequency are never merged, however alike.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions.text import fold_name, with_one_letter_dropped
from matchmart.operators.pick import greatest_per_key, least_per_key
from matchmart.operators.reshape import explode_alternatives, record
from matchmart.storage.scratch import materialize, materialize_if_large

# A full name must appear in at least this many matches in a league to be a correction candidate.
MIN_ESTABLISHED_MATCHES = 3

# A name is treated as a typo only if the candidate is at least this many times as frequent.
TYPO_FREQUENCY_RATIO = 5


def referee_name(spelling: str) -> Column:
    """Normalize a referee name, lowercasing it and removing accents and any country suffix after a comma."""
    return fold_name(F.substring_index(spelling, ",", 1))


def abbreviate_first_name(name: Column) -> Column:
    """Shorten the first word of a `referee_name` to its initial."""
    return F.regexp_replace(name, r"^(\S)\S* ", "$1 ")


def merge_referee_names(results_with_cards: DataFrame) -> DataFrame:
    """Map each league's spellings to a canonical `referee_name`, recording the rule used in `matched_by`.

    `match_count` and `cards` are totals per league and spelling.
    """
    spellings = materialize(
        results_with_cards.filter(F.isnotnull("referee"))
        .groupBy("league_id", "referee")
        .agg(F.count("*").alias("match_count"), F.sum("cards").alias("cards"))
        .withColumn("name", referee_name("referee"))
    )
    name_counts = spellings.groupBy("league_id", "name").agg(
        F.sum("match_count").alias("uses")
    )
    resolved_spellings = materialize(
        spellings.join(
            _find_name_corrections(name_counts), ["league_id", "name"], "left"
        ).withColumn("person", F.coalesce("meant", "name"))
    )
    matched_by = F.when(F.col("referee") == F.col("referee_name"), "usual").otherwise(
        F.coalesce("rule", F.lit("same_name"))
    )
    return resolved_spellings.join(
        materialize_if_large(_get_canonical_spellings(resolved_spellings)), "person"
    ).select(
        "league_id",
        "referee",
        "referee_name",
        matched_by.alias("matched_by"),
        "match_count",
        "cards",
    )


def sum_cards_by_referee(merged_names: DataFrame) -> DataFrame:
    """Aggregate the output of `merge_referee_names` into totals per `referee_name`."""
    return merged_names.groupBy("referee_name").agg(
        F.count_distinct("referee").alias("spellings"),
        F.sum("match_count").alias("match_count"),
        F.sum("cards").alias("cards"),
        (F.sum("cards") / F.sum("match_count")).alias("cards_per_match"),
    )


def _starts_with_initial(name: Column) -> Column:
    return name.rlike(r"^\S ")


def _build_blocking_keys(name_counts: DataFrame) -> DataFrame:
    """Generate the blocking keys that join each name to its candidates, within its league and across all leagues.

    Names that are one letter apart share a key, because deleting at most one letter from each makes
    them equal. This avoids an all-pairs comparison.
    """
    name = F.col("name")
    typo_keys = F.array_distinct(F.array_append(with_one_letter_dropped(name), name))
    blocking_keys = F.array_append(
        F.transform(typo_keys, lambda key: record({"rule": F.lit("typo"), "key": key})),
        record({"rule": F.lit("initial"), "key": abbreviate_first_name(name)}),
    )
    scopes = explode_alternatives(
        {"scope": F.col("league_id").cast("string")}, {"scope": F.lit("all")}
    )
    return name_counts.select("*", scopes).select("*", F.inline(blocking_keys))


def _find_name_corrections(name_counts: DataFrame) -> DataFrame:
    """Return the correction (`meant`) and matching `rule` for each abbreviated or misspelled name in a league."""
    name = F.col("name")
    is_typo_rule = F.col("rule") == "typo"
    keyed_names = _build_blocking_keys(name_counts)
    join_keys = ["scope", "rule", "key"]
    candidates = materialize_if_large(
        keyed_names.filter(
            ~_starts_with_initial(name) & (F.col("uses") >= MIN_ESTABLISHED_MATCHES)
        )
        .groupBy(*join_keys)
        .agg(
            F.min("name").alias("first"),
            F.max("name").alias("last"),
            F.max("uses").alias("their_uses"),
        )
    )
    may_be_typo = ~_starts_with_initial(name) & (
        F.col("their_uses") >= TYPO_FREQUENCY_RATIO * F.col("uses")
    )
    corrections = (
        keyed_names.join(candidates, join_keys)
        .filter(F.when(is_typo_rule, may_be_typo).otherwise(_starts_with_initial(name)))
        .withColumn("meant", F.explode(F.array("first", "last")))
        .filter(F.col("meant") != name)
        .groupBy(
            "league_id", "name", (F.col("scope") == "all").alias("is_abroad"), "rule"
        )
        .agg(F.when(F.min("meant") == F.max("meant"), F.min("meant")).alias("meant"))
    )
    return (
        least_per_key(corrections, ["league_id", "name"], ["is_abroad"])
        .dropna()
        .drop("is_abroad")
    )


def _get_canonical_spellings(resolved_spellings: DataFrame) -> DataFrame:
    """Return each person's most frequent spelling as `referee_name`, preferring those that needed no correction."""
    spelling_counts = resolved_spellings.groupBy(
        "person", F.col("referee").alias("referee_name")
    ).agg(
        F.bool_or(F.isnull("meant")).alias("is_own_name"),
        F.sum("match_count").alias("uses"),
    )
    return greatest_per_key(
        spelling_counts, ["person"], ["is_own_name", "uses"]
    ).select("person", "referee_name")
