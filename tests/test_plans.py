"""Plan shape: no Python UDFs, no cartesian or nested-loop joins, filters and columns pushed to scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from cartograph.plans import catalog, forecast, graph, recommend, storefront

QUERIES = [
    storefront.baskets, storefront.item_support, storefront.item_pair_counts, storefront.canonical_items,
    storefront.rules, storefront.fbt_rules_distinct_items, storefront.popularity_from_rules,
    storefront.popularity_topk_approx, storefront.products,
    recommend.fbt_lookup, recommend.recommend_fbt, recommend.similar_items, recommend.similar_products,
    recommend.upsell_by_price, recommend.upsell_by_size, recommend.upsell_by_size_larger_only,
    recommend.recommendations_cli_job,
    graph.basket_categories, graph.sample_baskets, graph.multi_category_baskets, graph.category_support,
    graph.category_pairs, graph.category_edge_metrics, graph.category_edges, graph.limit_outgoing_edges,
    graph.lift_graph, graph.category_graph_all_edges, graph.category_graph_sampled,
    graph.category_recommendations, graph.graph_summary, graph.graph_render_nodes, graph.graph_render_edges,
    graph.select_graph_nodes,
    forecast.weekly_sales, forecast.holdout_split, forecast.series_features, forecast.predictions,
    forecast.forecast_errors, forecast.forecast_mae, forecast.forecast_locations,
    forecast.interleave_by_location, forecast.forecast_results_page,
    catalog.flag_excluded_items, catalog.category_dimension, catalog.tag_sizes, catalog.search_catalog,
    catalog.search_log_matches, catalog.union_transaction_periods, catalog.cart_lines, catalog.cart_totals_job,
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: f"{q.__module__.split('.')[-1]}.{q.__name__}")
def test_no_forbidden_operators(spark, sf0001, query):
    text = plan_text(query(spark, sf0001))
    found = [op for op in FORBIDDEN if op in text]
    assert not found, f"{query.__name__} plan contains {found}"


def test_scans_read_only_needed_columns(spark, sf0001):
    from cartograph.operators.baskets import popularity
    from cartograph.plans.inputs import current_lines

    text = plan_text(popularity(current_lines(spark, sf0001)))
    assert "ReadSchema: struct<item_id:string>" in text
    text = plan_text(graph.basket_categories(spark, sf0001))
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(updated_date)" in text


@pytest.mark.parametrize("query,scans,shuffles", [
    (storefront.item_pair_counts, 1, 4), (catalog.cart_lines, 1, 1), (graph.sample_baskets, 3, 2)],
    ids=["pairs", "carts", "sample"])
def test_scans_and_shuffles_are_few(spark, sf0001, query, scans, shuffles):
    plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(") <= shuffles
    assert plan.count("FileScan parquet") == scans


def test_results_do_not_depend_on_partition_count(spark, sf0001):
    from compare import rows_of

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of(recommend.similar_items(spark, sf0001))
        b = rows_of(storefront.rules(spark, sf0001))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        assert rows_of(recommend.similar_items(spark, sf0001)) == a
        assert rows_of(storefront.rules(spark, sf0001)) == b
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
