from itertools import count

from matchmart.identity import queries
from tests.made_up import match, write_tables
from tests.support import assert_same_rows, get_data_dir, collect_rows, fetch_sql_rows

# Synthetic name variants: (league ID, spelling) -> (match count, expected canonical name).
NAME_VARIANTS = {
    (1, "Žofia Brüder"): (9, "Žofia Brüder"),
    (1, "Žofia BRÜDER "): (1, "Žofia Brüder"),
    (1, "Žofia Brüder, Ys"): (2, "Žofia Brüder"),
    (1, "Ž. Brüder"): (12, "Žofia Brüder"),
    (1, "Zofia Brder"): (1, "Žofia Brüder"),
    (1, "Žofia Brüdar"): (1, "Žofia Brüder"),
    # The same abbreviation resolves to a different referee in league 2, and is unresolved in a league with neither.
    (2, "Zeno Bruder"): (5, "Zeno Bruder"),
    (2, "Ž. Brüder"): (1, "Zeno Bruder"),
    (3, "Ž. Brüder"): (1, "Ž. Brüder"),
    # A visiting referee's misspelled name resolves to the canonical name from their own league.
    (3, "Zeno Brudr"): (1, "Zeno Bruder"),
    # Two referees at edit distance 1 stay separate, and a variant that could match either is not merged.
    (4, "Ann Marten"): (20, "Ann Marten"),
    (4, "Ann Martin"): (6, "Ann Martin"),
    (4, "Ann Martn"): (1, "Ann Martn"),
}


def test_merges_only_unambiguous_name_variants(spark, tmp_path):
    match_ids = count()
    matches = [
        match(
            next(match_ids),
            1,
            2,
            "0:0",
            league_id=str(league_id),
            match_referee=spelling,
        )
        for (league_id, spelling), (match_count, _) in NAME_VARIANTS.items()
        for _ in range(match_count)
    ]
    merged_df = queries.referee_spellings(
        spark, write_tables(tmp_path, raw_matches=matches)
    )
    assert_same_rows(
        collect_rows(merged_df, "league_id", "referee", "match_count", "referee_name"),
        [(*variant, *expected) for variant, expected in NAME_VARIANTS.items()],
    )


def test_referee_merge_preserves_totals_and_leaves_few_singletons(spark):
    data_dir = get_data_dir("sf0.01")
    referees = collect_rows(
        queries.referee_name_merge(spark, data_dir), "match_count", "cards"
    )
    [(total_matches, total_cards, variant_count)] = fetch_sql_rows(
        data_dir,
        "SELECT count(*), sum(cards), count(DISTINCT referee) FROM results_with_cards WHERE referee NOTNULL",
    )
    assert [sum(column) for column in zip(*referees, strict=True)] == [
        total_matches,
        total_cards,
    ]
    assert len(referees) < variant_count / 2
    assert sum(match_count == 1 for match_count, _ in referees) <= 0.05 * len(referees)
