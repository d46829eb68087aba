"""Forecasts of match outcomes, card counts and starting line-ups.

Each model is trained on matches before a cutoff date and predicts matches on or after it. Features use
only data from before each match, which prevents leakage when the forecasts are evaluated.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.functions import football
from matchmart.identity.referees import referee_name, abbreviate_first_name
from matchmart.operators.ordered import with_row_number
from matchmart.operators.reshape import Fields, explode_sides
from matchmart.operators.skew import repartition_by_row_count
from matchmart.schemas import MATCH_ORDER
from matchmart.storage.scratch import materialize, materialize_if_large

LATEST_SEASON_START = date(2022, 8, 5)

OUTCOMES = {"HW": "p_home", "D": "p_draw", "AW": "p_away"}

# Smoothing strength: the number of pseudo-observations of the prior included in each mean.
PRIOR_SAMPLE_SIZE = 6

# Probability mass spread uniformly across the outcomes, so that none has zero probability.
UPSET_SHARE = 0.005

# Spark's floating-point summation order is nondeterministic. Rounding the coefficients keeps runs reproducible.
COEFFICIENT_DIGITS = 6

# Size of the lookback window for a player's selection record, in team matches.
RECENT_MATCHES = 5

# Two-bit player status per match, and the number of matches that fit in 62 bits after the lookback window.
_NAMED, _STARTED = 0b01, 0b11
_MATCHES_PER_BITMASK = 31 - RECENT_MATCHES


def with_smoothed_historical_mean(
    df: DataFrame, keys: Sequence[str], value_col: str, prior: float, output_col: str
) -> DataFrame:
    """Add the smoothed mean of `value_col` over rows with the same `keys` and an earlier `match_date`.

    Falls back to `prior` if there are no earlier rows or a key is null.
    """
    daily_keys = [*keys, "match_date"]
    daily_df = df.groupBy(*daily_keys).agg(
        F.sum(value_col).alias("total"), F.count("*").alias("cases")
    )
    # After pre-aggregation, each window partition has at most one row per calendar day.
    window = (
        Window.partitionBy(*keys)
        .orderBy("match_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    mean = (F.sum("total").over(window) + PRIOR_SAMPLE_SIZE * prior) / (
        F.sum("cases").over(window) + PRIOR_SAMPLE_SIZE
    )
    return df.join(
        daily_df.select(*daily_keys, mean.alias(output_col)), daily_keys, "left"
    ).fillna(prior, [output_col])


def _to_training_examples(
    df: DataFrame, feature_cols: Sequence[str], label: Column
) -> DataFrame:
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)
    return assembled_df.select("features", label.cast("double").alias("label"))


def _linear_predictor(
    feature_cols: Sequence[str], weights: np.ndarray, intercept: float
) -> Column:
    terms = zip(
        feature_cols, np.round(weights, COEFFICIENT_DIGITS).tolist(), strict=True
    )
    return sum(
        (weight * F.col(name) for name, weight in terms),
        F.lit(round(float(intercept), COEFFICIENT_DIGITS)),
    )


def forecast_outcomes(
    sides_df: DataFrame, cutoff_date: date = LATEST_SEASON_START
) -> DataFrame:
    """Predict home win, draw and away win probabilities from `team_results`.

    Fits a multinomial logistic regression on `edge`: the home team's historical goal difference per match
    minus the away team's.
    """
    margins_df = sides_df.select(
        "match_id",
        "match_date",
        "team_id",
        "is_home",
        (F.col("goals_for") - F.col("goals_against")).alias("margin"),
    )
    home_sign = F.when(F.col("is_home"), 1).otherwise(-1)
    matches_df = materialize(
        with_smoothed_historical_mean(
            margins_df, ["team_id"], "margin", 0.0, "strength"
        )
        .groupBy("match_id", "match_date")
        .agg(
            F.sum(home_sign * F.col("strength")).alias("edge"),
            F.max(home_sign * F.col("margin")).alias("home_margin"),
            F.max(-home_sign * F.col("margin")).alias("away_margin"),
        )
        .withColumn("outcome", football.outcome("home_margin", "away_margin"))
    )
    history_df = matches_df.filter(F.col("match_date") < cutoff_date)
    logits = [F.lit(0.0)] * len(OUTCOMES)
    if history_df.select("outcome").distinct().count() == len(OUTCOMES):
        train_df = _to_training_examples(
            history_df,
            ["edge"],
            F.array_position(F.lit(list(OUTCOMES)), F.col("outcome")) - 1,
        )
        model = LogisticRegression(family="multinomial", regParam=1e-4).fit(train_df)
        class_params = zip(
            model.coefficientMatrix.toArray(),
            model.interceptVector.toArray(),
            strict=True,
        )
        logits = [
            _linear_predictor(["edge"], weights, intercept)
            for weights, intercept in class_params
        ]

    def smoothed_softmax(logit: Column) -> Column:
        softmax = 1 / sum(F.exp(other_logit - logit) for other_logit in logits)
        return (1 - UPSET_SHARE) * softmax + UPSET_SHARE / len(OUTCOMES)

    probabilities = [
        smoothed_softmax(logit).alias(name)
        for logit, name in zip(logits, OUTCOMES.values(), strict=True)
    ]
    return matches_df.filter(F.col("match_date") >= cutoff_date).select(
        "match_id", "outcome", *probabilities
    )


def forecast_cards(
    results_with_cards_df: DataFrame, cutoff_date: date = LATEST_SEASON_START
) -> DataFrame:
    """Predict the number of cards in each match.

    Fits a linear regression on the historical card rates of the referee and the two teams.
    Referees are keyed by initial and surname, which are consistent across most spellings of a name.
    """
    matches_df = materialize(
        results_with_cards_df.withColumn(
            "referee", abbreviate_first_name(referee_name("referee"))
        )
    )
    is_train = F.col("match_date") < cutoff_date
    mean_cards = (
        matches_df.filter(is_train).agg(F.sum("cards") / F.count("*")).first()[0] or 0.0
    )

    def booking_fields(side: str, _: str) -> Fields:
        return {"team_id": f"{side}_team_id", "booked": f"{side}_cards"}

    bookings_df = matches_df.select(
        "match_id", "match_date", explode_sides(booking_fields)
    )
    team_rates_df = with_smoothed_historical_mean(
        bookings_df, ["team_id"], "booked", mean_cards / 2, "rate"
    )
    feature_cols = ["referee_rate", "team_rate"]
    features_df = materialize(
        with_smoothed_historical_mean(
            matches_df, ["referee"], "cards", mean_cards, "referee_rate"
        )
        .join(
            team_rates_df.groupBy("match_id").agg(F.sum("rate").alias("team_rate")),
            "match_id",
        )
        .select("match_id", "match_date", "cards", *feature_cols)
    )
    expected = F.lit(0.0)
    if mean_cards:
        train_df = _to_training_examples(
            features_df.filter(is_train), feature_cols, F.col("cards")
        )
        model = LinearRegression(solver="normal", regParam=0.01).fit(train_df)
        expected = F.greatest(
            _linear_predictor(
                feature_cols, model.coefficients.toArray(), model.intercept
            ),
            expected,
        )
    return features_df.filter(~is_train).select(
        "match_id", "cards", expected.alias("expected_cards")
    )


def forecast_starters(
    appearances_df: DataFrame, cutoff_date: date = LATEST_SEASON_START
) -> DataFrame:
    """Predict each recently named player's probability of starting the team's next match, from `player_appearances`.

    The estimate is the smoothed historical start rate of players with the same recent selection record.
    """
    candidates_df = _build_starter_candidates(appearances_df)
    is_train = F.col("match_date") < cutoff_date
    count_exprs = [F.count_if("started").alias("starts"), F.count("*").alias("cases")]
    # Safe to collect: there are at most 4 ** RECENT_MATCHES distinct records, regardless of input size.
    record_counts = (
        candidates_df.filter(is_train).groupBy("record").agg(*count_exprs).collect()
    )
    base_rate = (sum(row.starts for row in record_counts) + 1) / (
        sum(row.cases for row in record_counts) + 2
    )
    probabilities = [base_rate] * 4**RECENT_MATCHES
    for row in record_counts:
        probabilities[row.record] = (row.starts + PRIOR_SAMPLE_SIZE * base_rate) / (
            row.cases + PRIOR_SAMPLE_SIZE
        )
    p_start = F.get(F.lit(np.array(probabilities)), "record").alias("p_start")
    return candidates_df.filter(~is_train).select(
        "match_id", "team_id", "player_id", "started", p_start
    )


def _build_starter_candidates(appearances_df: DataFrame) -> DataFrame:
    """Return the recently named players for each team and match, with a flag for whether they `started` it.

    `record` is a bitmask with two bits per recent match: whether the player was named and whether they
    started. It is extracted from a longer `history` bitmask covering a chunk (`stretch`) of the team's
    matches, so only one row per player and chunk is shuffled and materialized.
    """
    appearances_df = materialize_if_large(
        appearances_df.select("team_id", *MATCH_ORDER, "player_id", "started")
    )
    team_matches_df = appearances_df.select("team_id", *MATCH_ORDER).distinct()
    schedule_df = materialize_if_large(
        with_row_number(team_matches_df, ["team_id"], MATCH_ORDER, "match_no")
    )

    def chunk_index(match_offset: int) -> Column:
        return F.floor((F.col("match_no") + match_offset) / _MATCHES_PER_BITMASK)

    # Each bitmask starts with the lookback window before its chunk, so those matches appear in two bitmasks.
    bit_offset = (
        2
        * (F.col("match_no") - _MATCHES_PER_BITMASK * F.col("stretch") + RECENT_MATCHES)
    ).cast("int")
    status_bits = F.when(F.col("started"), _STARTED).otherwise(_NAMED).cast("bigint")
    histories_df = (
        repartition_by_row_count(appearances_df, "team_id", *MATCH_ORDER)
        .join(schedule_df, ["team_id", *MATCH_ORDER])
        .withColumn(
            "stretch",
            F.explode(F.sequence(chunk_index(0), chunk_index(RECENT_MATCHES))),
        )
        .groupBy("team_id", "stretch", "player_id")
        .agg(
            F.bit_or(F.call_function("shiftleft", status_bits, bit_offset)).alias(
                "history"
            )
        )
    )
    chunks_df = schedule_df.groupBy("team_id", chunk_index(0).alias("stretch")).agg(
        F.collect_list(F.struct("match_no", *MATCH_ORDER)).alias("matches")
    )

    def extract_status_bits(start_bit: Column, num_matches: int) -> Column:
        return (
            F.call_function("shiftright", F.col("history"), start_bit)
            .bitwiseAND(4**num_matches - 1)
            .cast("int")
        )

    return (
        materialize(histories_df.join(chunks_df, ["team_id", "stretch"]))
        .select("team_id", "player_id", "stretch", "history", F.inline("matches"))
        .withColumn(
            "record",
            extract_status_bits(bit_offset - 2 * RECENT_MATCHES, RECENT_MATCHES),
        )
        .withColumn("started", extract_status_bits(bit_offset, 1) == _STARTED)
        .filter(F.col("record") != 0)
    )
