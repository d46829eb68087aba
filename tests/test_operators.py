import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, groupby

import pandas as pd
import pytest
from pyspark.sql import functions as F

from matchmart.analysis.players import teammate_pairs
from matchmart.operators import nested, ordered
from matchmart.operators.components import rebatch_frames, connected_components
from matchmart.operators.keys import semi_join, anti_join
from matchmart.operators.pick import greatest_per_key, least_per_key
from matchmart.operators.profile import profile_tables
from matchmart.operators.similarity import find_similar_sets
from matchmart.operators.skew import on_both_sides, assign_comparison_tiles
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def skewed_groups() -> dict:
    """Return ordered values per key, including a hot key that holds most rows and a null key."""
    rng = random.Random(0)
    sizes = {"hot": 60, None: 7, "pair": 2, "single": 1}
    return {
        key: [rng.choice([None, 1, 1, 2, 5]) for _ in range(size)]
        for key, size in sizes.items()
    }


def make_dataframe(session, groups):
    rows = [
        (key, step, value)
        for key, values in groups.items()
        for step, value in enumerate(values)
    ]
    return session.createDataFrame(
        random.Random(1).sample(rows, len(rows)), "key string, step int, value bigint"
    )


def test_window_functions_match_python_reference(any_session, skewed_groups):
    result = ordered.OrderedGroups.of(
        make_dataframe(any_session, skewed_groups), ["key"], ["step"]
    ).add(
        number=ordered.row_number(),
        total=ordered.running_sum("value"),
        greatest=ordered.running_max("value"),
        before=ordered.lag("value"),
        after=ordered.lead("value"),
        recent=ordered.collect_preceding(F.col("step"), 5),
    )
    expected = []
    for key, values in skewed_groups.items():
        padded = [None, *values, None]
        for step, value in enumerate(values):
            non_null_prefix = [x for x in values[: step + 1] if x is not None]
            aggregates = (
                step + 1,
                sum(non_null_prefix),
                max(non_null_prefix, default=None),
            )
            expected.append(
                (
                    key,
                    step,
                    value,
                    *aggregates,
                    padded[step],
                    padded[step + 2],
                    [*range(step)][-5:],
                )
            )
    assert_same_rows(collect_rows(result.rows), expected)


def test_row_number_is_global_without_partition_keys(any_session):
    numbered_df = ordered.with_row_number(
        any_session.range(0, 50, 1, 4), [], [F.desc("id")], "place"
    )
    assert_same_rows(
        collect_rows(numbered_df), [(row_id, 50 - row_id) for row_id in range(50)]
    )


def test_ties_share_a_rank(any_session, skewed_groups):
    scores = [value or 0 for value in skewed_groups["hot"]]
    ranked_df = ordered.with_rank(
        make_dataframe(any_session, {"hot": scores}), ["key"], "value", "step", "rank"
    )
    expected = [(score, 1 + sum(other > score for other in scores)) for score in scores]
    assert_same_rows(collect_rows(ranked_df, "value", "rank"), expected)


def test_runs_are_numbered_across_slices(any_session, skewed_groups):
    values = [value or 1 for value in skewed_groups["hot"]]
    runs_df = ordered.with_run_number(
        make_dataframe(any_session, {"hot": values}), ["key"], ["step"], "value", "run"
    )
    run_numbers = [
        run_number
        for run_number, (_, run) in enumerate(groupby(values), 1)
        for _ in run
    ]
    assert_same_rows(collect_rows(runs_df, "step", "run"), enumerate(run_numbers))


def test_least_and_greatest_per_key_respect_null_ordering(spark):
    df = spark.createDataFrame(
        [(None, "b", 1), (None, None, 2), (None, "a", 3)], "key int, by string, id int"
    )
    selected_ids = {
        (selector.__name__, nulls_high): selector(df, ["key"], ["by"], nulls_high)
        .first()
        .id
        for selector in (least_per_key, greatest_per_key)
        for nulls_high in (False, True)
    }
    assert selected_ids == {
        ("least_per_key", False): 2,
        ("least_per_key", True): 3,
        ("greatest_per_key", False): 1,
        ("greatest_per_key", True): 2,
    }


def test_semi_and_anti_joins_are_null_safe_and_preserve_duplicates(any_session):
    df = any_session.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "key int")
    keys_df = any_session.createDataFrame([(1,), (1,), (None,)], "key int")
    assert_same_rows(collect_rows(semi_join(df, keys_df)), [(1,), (1,), (None,)])
    assert_same_rows(collect_rows(anti_join(df, keys_df)), [(2,), (2,)])


def test_split_documents_handles_arbitrary_schemas(spark):
    documents_df = spark.createDataFrame(
        [(1, ("", [((True,),), None])), (2, None), (3, (" ", []))],
        "id int, `a.b` struct<note: string, items: array<struct<flag: struct<set: boolean>>>>",
    )
    tables = nested.split_documents(documents_df, "parent", "id")
    assert {name: df.columns for name, df in tables.items()} == {
        "parent": ["id", "a.b_note"],
        "a.b_items": ["flag_set", "id"],
    }
    assert_same_rows(
        collect_rows(tables["parent"]), [("1", None), ("2", None), ("3", " ")]
    )
    assert_same_rows(collect_rows(tables["a.b_items"]), [("true", "1"), (None, "1")])


def test_split_documents_rejects_field_colliding_with_parent_key(spark):
    documents_df = spark.createDataFrame([], "id int, items array<struct<ID: int>>")
    with pytest.raises(nested.NameClash, match="id would occur twice"):
        nested.split_documents(documents_df, "parent", "id")


def test_profile_returns_exact_counts_and_zeros_for_empty_table(spark):
    df = spark.createDataFrame([("a",), ("a",), ("A",), (None,)], "text string")
    profile_df = profile_tables({"full": df, "empty": df.limit(0)})
    assert_same_rows(
        collect_rows(profile_df),
        [("full", "text", 4, 3, 2), ("empty", "text", 0, 0, 0)],
    )


def test_connected_components_handles_long_chain_star_and_separate_scopes(any_session):
    chain = random.Random(0).sample(range(100, 160), 60)
    edges = [("x", a, b) for a, b in zip(chain, chain[1:], strict=False)]
    edges += [("x", 2**40, leaf) for leaf in range(-3, 20)] * 2 + [
        ("y", 100, 5),
        ("y", 7, 7),
    ]
    labels_df = connected_components(
        any_session.createDataFrame(edges, "scope string, a long, b long"), ["scope"]
    )
    expected = [("x", node, 100) for node in chain] + [
        ("x", node, -3) for node in (*range(-3, 20), 2**40)
    ]
    assert_same_rows(collect_rows(labels_df), [*expected, ("y", 100, 5), ("y", 5, 5)])


@pytest.mark.parametrize("threshold", [Fraction("0.85"), Fraction("0.5")], ids=str)
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    rng, sets = random.Random(0), defaultdict(set)
    for set_id in range(150):
        base_tokens = range(rng.choice([2, 12, 20, 22, 90]))
        sets[set_id] = {
            -1,
            *(
                token if rng.random() < 0.94 else rng.randrange(200)
                for token in base_tokens
            ),
        }
    members = [
        (set_id, token) for set_id, tokens in sets.items() for token in tokens
    ] * 2
    pairs_df = find_similar_sets(
        spark.createDataFrame(members, "set_id long, token long"),
        threshold,
        least_size=4,
    )
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(
            [set_id for set_id in sets if len(sets[set_id]) >= 4], 2
        )
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    assert len(expected) > 100
    assert_same_rows(collect_rows(pairs_df), expected)


def test_rebatch_frames_respects_max_batch_size():
    frames = (pd.DataFrame({"a": range(size)}) for size in (2, 2, 2, 12))
    assert [len(batch) for batch in rebatch_frames(frames, 5)] == [4, 2, 5, 5, 2]


def test_hot_key_is_split_into_bounded_tiles_covering_each_pair_once(spark):
    df = spark.range(330).withColumn(
        "key", F.when(F.col("id") < 300, -1).otherwise(F.col("id") % 10)
    )
    tiles_df = assign_comparison_tiles(
        on_both_sides(df), ["key"], "is_left", "id", side_rows=30
    )
    left_df, right_df = (
        tiles_df.where(F.col("is_left") == side).select("key", "tile", "id")
        for side in (True, False)
    )
    pairs_df = left_df.join(right_df.withColumnRenamed("id", "other"), ["key", "tile"])
    assert (
        pairs_df.count()
        == pairs_df.select("id", "other").distinct().count()
        == 300**2 + 10 * 3**2
    )
    tile_sizes = [
        size
        for (size,) in collect_rows(
            pairs_df.where("key = -1").groupBy("tile").count(), "count"
        )
    ]
    assert len(tile_sizes) == 100 and max(tile_sizes) <= 3 * 30**2


def test_teammate_pairs_returns_all_pairs_for_oversized_lineup(spark):
    key_cols = {"match_id": F.lit(1), "team_id": F.lit(2)}
    result_cols = {
        "match_date": F.current_date(),
        "points": F.lit(3),
        "goals_for": F.lit(1),
        "goals_against": F.lit(0),
    }
    starts_df = spark.range(400).toDF("player_id").withColumns(key_cols)
    pairs_df = teammate_pairs(
        starts_df, spark.range(1).withColumns(key_cols | result_cols)
    )
    assert collect_rows(pairs_df.groupBy("starts_together", "points").count()) == [
        (1, 3, 400 * 399 // 2)
    ]


def test_find_similar_sets_returns_all_pairs_for_many_identical_sets(spark):
    df = spark.range(1200).select(
        (F.col("id") % 600).alias("set_id"), F.floor(F.col("id") / 600).alias("token")
    )
    assert collect_rows(
        find_similar_sets(df, Fraction(1)).groupBy("shared").count()
    ) == [(2, 600 * 599 // 2)]
