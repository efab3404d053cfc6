"""Category graph queries against reference SQL, plus the hand-sized formula cases."""

from __future__ import annotations

import math

import pytest
from compare import assert_same
from cartograph.plans import graph as g

CASES = [
    ("basket_categories", g.BASKET_CATEGORIES_SQL),
    ("sample_baskets", g.SAMPLE_BASKETS_SQL),
    ("multi_category_baskets", g.MULTI_CATEGORY_BASKETS_SQL),
    ("category_support", g.CATEGORY_SUPPORT_SQL),
    ("category_pairs", g.CATEGORY_PAIRS_SQL),
    ("category_edge_metrics", g.CATEGORY_EDGE_METRICS_SQL),
    ("category_edges", g.CATEGORY_EDGES_SQL),
    ("limit_outgoing_edges", g.LIMIT_OUTGOING_EDGES_SQL),
    ("category_graph_lift_job", g.CATEGORY_GRAPH_LIFT_SQL),
    ("category_graph_basic_job", g.CATEGORY_GRAPH_BASIC_SQL),
    ("category_graph_all_edges", g.CATEGORY_GRAPH_ALL_EDGES_SQL),
    ("category_graph_sampled", g.CATEGORY_GRAPH_SAMPLED_SQL),
    ("category_recommendations", g.CATEGORY_RECOMMENDATIONS_SQL),
    ("graph_summary", g.GRAPH_SUMMARY_SQL),
    ("graph_render_nodes", g.GRAPH_RENDER_NODES_SQL),
    ("graph_render_edges", g.GRAPH_RENDER_EDGES_SQL),
    ("category_neighbourhood", g.CATEGORY_NEIGHBOURHOOD_SQL),
    ("select_graph_nodes", g.SELECT_GRAPH_NODES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same(getattr(g, name)(spark, sf001), sf001, sql)


def test_dimension_matches_reference_sql_on_odd_rows(spark, odd):
    assert_same(g.dimension(spark, odd), odd, g.CATEGORY_DIMENSION_SQL)
    assert_same(g.category_graph_lift_job(spark, odd), odd, g.CATEGORY_GRAPH_LIFT_SQL)


def _folder(spark):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _edges(spark, pairs):
    rows = [(a, b, 1, 1, 1, 0.5, 0.5, 2.0, w) for a, b, w in pairs]
    return spark.createDataFrame(rows, "source string, target string, count_ab long, count_a long, count_b long, "
                                       "p_b_given_a double, p_a_given_b double, lift double, weight double")


def test_graph_job_parameters(spark, sf0001):
    import os
    import tempfile

    out = tempfile.mkdtemp(prefix="run-graph-", dir="/tmp")
    edges = g.category_graph_job(spark, sf0001, out, formula="basic", min_cooccur=10, only_positive_lift=False,
                                 max_outgoing=0)
    rows = edges.collect()
    assert rows and all(r.source < r.target for r in rows)
    assert len(rows) == g.build_graph(spark, sf0001, formula="basic", min_cooccur=10,
                                      only_positive_lift=False).edges.count()
    summary = spark.read.json(os.path.join(out, "summary")).collect()[0]
    assert summary.kept_edges == len(rows) and summary.raw_edges == len(rows)
