"""Physical plans: no nested loops in the shaped joins, no Python in column operators,
filters and column pruning reach the scan."""

import pytest

from roomscope import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


NO_LOOPS = ["top_alerts", "match_alerts", "places_within_radius", "refresh_personal_feeds",
            "merge_by_contact", "geocode_locations", "accept_reports", "phone_keys"]


@pytest.mark.parametrize("name", NO_LOOPS)
def test_no_nested_loop_or_cartesian(spark, tables, name):
    text = plan_text(getattr(jobs, name)(spark, tables))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


JVM_ONLY = ["visible_listings", "filtered_listing_search", "resolve_search_defaults", "match_alerts",
            "top_alerts", "phone_keys", "preview_images", "embedding_text", "market_summary",
            "daily_listing_counts", "listing_quality_checks", "explode_details", "accept_reports",
            "apply_report_counts", "parse_model_replies", "count_nearby", "top_places"]


@pytest.mark.parametrize("name", JVM_ONLY)
def test_column_operators_stay_in_the_jvm(spark, tables, name):
    text = plan_text(getattr(jobs, name)(spark, tables))
    for node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


@pytest.fixture
def long_metadata(spark):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_search_filters_reach_the_scan(spark, tables, long_metadata):
    text = plan_text(jobs.filtered_listing_search(spark, tables))
    for f in ("LessThan(report_count,3)", "GreaterThanOrEqual(price,200)", "LessThanOrEqual(price,3000)",
              "EqualTo(laundry_available,true)"):
        assert f in text
    assert "listing_vec" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_alert_dates_reach_the_scan(spark, tables, long_metadata):
    text = plan_text(jobs.top_alerts(spark, tables))
    assert "GreaterThanOrEqual(listing_date,2024-01-25)" in text
    assert "LessThanOrEqual(listing_date,2024-01-30)" in text
