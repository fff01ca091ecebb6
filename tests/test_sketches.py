"""Tests that sketch estimates stay within their error bounds of the exact results."""

import pytest
from pyspark.sql.functions import desc

from tests.support import run_sql
from viewmill.catalog import get_package_queries
from viewmill.sketches import queries
from viewmill.sketches.distinct import estimate_distinct_count, id_sketch
from viewmill.sketches.frequency import CountMinSketch, estimate_view_counts
from viewmill.sources.tables import read_events
from viewmill.sql import VIEWS

EXACT_COUNTS_SQL = f"""
WITH {VIEWS} SELECT entity, entity_id, count(*) AS truth FROM entity_views
WHERE entity <> 'category' GROUP BY ALL"""


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def join_with_exact_results(estimates_df, exact_sql, data_dir):
    """Join the estimates to the exact results, asserting that both have the same keys."""
    estimates_pdf = estimates_df.toArrow().to_pandas()
    exact_pdf = run_sql(exact_sql, data_dir).to_pandas()
    joined = estimates_pdf.merge(exact_pdf, validate="one_to_one")
    assert len(joined) == len(estimates_pdf) == len(exact_pdf) > 0
    return joined


def test_unique_viewers(spark, data_dir):
    exact_sql = f"""WITH {VIEWS}
    SELECT asset_id, count(*) AS asset_vv, count(DISTINCT raw_user_id) AS truth
    FROM views GROUP BY asset_id"""
    joined = join_with_exact_results(
        queries.approx_unique_viewers(spark, data_dir), exact_sql, data_dir
    )
    assert ((joined.viewers - joined.truth).abs() <= 0.03 * joined.truth).all()


def test_rolling_entities(spark, data_dir):
    exact_sql = f"""WITH {VIEWS}
    SELECT entity, view_date, count(DISTINCT entity_id) AS truth
    FROM (SELECT DISTINCT event_time::DATE AS view_date FROM views) JOIN entity_views
      ON event_time::DATE <= view_date AND event_time::DATE > view_date - INTERVAL 3 MONTH
    WHERE entity <> 'category' GROUP BY ALL"""
    joined = join_with_exact_results(
        queries.approx_rolling_entities(spark, data_dir), exact_sql, data_dir
    )
    assert ((joined.records - joined.truth).abs() <= 0.03 * joined.truth).all()


def test_completion_quantiles(spark, data_dir):
    exact_sql = f"""WITH {VIEWS}, rated AS (SELECT *, watch_time / video_duration AS rate FROM views)
    SELECT category AS primary_category_1, count(*) AS views, list(rate) AS rates,
           unnest([10, 25, 50, 75, 90, 99]) AS pct
    FROM rated WHERE isfinite(rate) GROUP BY category"""
    joined = join_with_exact_results(
        queries.approx_completion_quantiles(spark, data_dir), exact_sql, data_dir
    )
    for row in joined.itertuples():
        min_rank = (row.rates < row.completion_rate).sum() + 1
        max_rank = (row.rates <= row.completion_rate).sum()
        tolerance = 0.001 * row.views + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= row.pct * row.views / 100 <= max_rank + tolerance


def test_heavy_keys(spark, data_dir):
    exact_sql = """
    SELECT entity, coalesce(id, 'Unknown') AS entity_id, count(*) AS estimated_rows
    FROM (SELECT unnest(['user', 'asset']) AS entity, unnest([user_id, asset_id]) AS id
          FROM watch_events)
    GROUP BY ALL HAVING count(*) * 200 >= (SELECT count(*) FROM watch_events)"""
    join_with_exact_results(
        queries.approx_heavy_keys(spark, data_dir), exact_sql, data_dir
    )


def test_approx_view_counts(spark, data_dir):
    joined = join_with_exact_results(
        queries.approx_count_encode(spark, data_dir), EXACT_COUNTS_SQL, data_dir
    )
    assert (joined.estimated_vv - joined.truth).between(0, 1).all()


def test_count_min_sketch_respects_size_and_error_bounds_under_collisions(
    spark, sample_dir, tmp_path
):
    sketch = CountMinSketch.with_error(share=0.02)
    estimates_df = estimate_view_counts(
        read_events(spark, sample_dir), str(tmp_path), sketch
    )
    joined = join_with_exact_results(estimates_df, EXACT_COUNTS_SQL, sample_dir)
    overcount = joined.estimated_vv - joined.truth
    assert overcount.min() >= 0 < overcount.max()
    assert (overcount <= 0.02 * joined.truth.sum() / 2).mean() >= 0.99
    assert sketch.load(spark, str(tmp_path)).count() <= 2 * sketch.depth * sketch.width


def test_empty_input_returns_no_estimates(spark, empty_dir):
    for query in get_package_queries("sketches").values():
        assert query(spark, empty_dir).isEmpty()


def test_distinct_count_is_invariant_to_order_duplicates_and_partitioning(spark):
    ids_df = spark.range(50_000, numPartitions=1)
    variants = (
        ids_df,
        ids_df.orderBy(desc("id")).coalesce(1),
        ids_df.union(ids_df).repartition(5),
    )
    estimates = {
        df.agg(estimate_distinct_count(id_sketch("id"))).first()[0] for df in variants
    }
    assert len(estimates) == 1
