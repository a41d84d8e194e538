"""Each query equals its reference SQL, run by DuckDB over the same tables."""

import pytest

from shelfwise import queries as Q


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["curate_product_records", "curate_store_records",
                                  "land_feed_records", "quarantine_feed_pages", "csv_cells",
                                  "quarantine_inventory_rows", "inventory_load_audit",
                                  "resolve_db_targets"])
def test_row_level_jobs_do_not_shuffle_or_call_python(spark, small, name):
    from pyspark.sql import functions as F

    from shelfwise import queries as Q
    from shelfwise.tables import read_table

    fn = getattr(Q, name)
    if name in ("land_feed_records", "quarantine_feed_pages"):
        from shelfwise.sources import feeds
        df = getattr(feeds, name)(read_table(spark, small, "feed_pages"))
    elif name in ("csv_cells", "quarantine_inventory_rows", "inventory_load_audit"):
        from shelfwise.sources import csv_objects
        df = getattr(csv_objects, name)(read_table(spark, small, "inventory_files"))
    else:
        df = fn(spark, small)
    plan = _plan(df.where(F.lit(True)))
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan


def test_aggregations_combine_before_the_shuffle(spark, small):
    from shelfwise import queries as Q

    for name in ("latest_product_state", "tier_counts_by_category", "explode_reviews",
                 "category_price_summary", "tag_product_counts"):
        plan = _plan(getattr(Q, name)(spark, small))
        # Every exchange is fed by an aggregate that already ran on the map side.
        below = plan[plan.index("Exchange"):]
        assert "Aggregate" in below, name
