"""Test that approximate aggregates stay within their stated error bounds."""

import math

import pytest

from matchmart.quality import queries
from tests.support import get_data_dir, collect_rows, fetch_sql_rows


@pytest.fixture(params=["sf0.1", "messy"])
def folder(request, messy_dir) -> str:
    return messy_dir if request.param == "messy" else get_data_dir(request.param)


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact_sql = """
        SELECT nullif(league_id, ''), list_sort(list((epoch_us(received_at) - epoch_us(fetched_at)) / 1e6))
        FROM (SELECT DISTINCT delivery_id, league_id, received_at, fetched_at FROM match_documents) GROUP BY ALL
    """
    exact = dict(fetch_sql_rows(folder, exact_sql))
    rows = collect_rows(queries.approx_delivery_delay(spark, folder))
    assert {row[0]: row[1:3] for row in rows} == {
        league: (len(delays), delays[-1]) for league, delays in exact.items()
    }
    for league, count, _, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count) + 1
            assert (
                exact[league][max(min_rank, 1) - 1]
                <= estimate
                <= exact[league][min(max_rank, count) - 1]
            )


def test_approx_frequent_values_includes_heavy_hitters_and_excludes_rare_values(
    spark, folder
):
    exact_sql = """
        SELECT (table_name, column_name, value), count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name)
            AS share
        FROM raw_cells GROUP BY table_name, column_name, value QUALIFY share >= 0.04
    """
    exact = dict(fetch_sql_rows(folder, exact_sql))
    estimated = {
        row[:3]: row[3] / row[4]
        for row in collect_rows(queries.approx_frequent_values(spark, folder))
    }
    assert (
        {value for value, frequency in exact.items() if frequency >= 0.05}
        <= estimated.keys()
        <= exact.keys()
    )
    assert estimated == pytest.approx(
        {value: exact[value] for value in estimated}, abs=0.01
    )
