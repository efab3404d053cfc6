"""Category cross-sell graph jobs over both sales periods."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from cartograph.operators import catalog as cat
from cartograph.operators import graph as gr
from cartograph.plans import inputs
from cartograph.session import ensure_checkpoint_dir, work_dir
from cartograph.sources import read_table, union_transactions, write_records, write_table

NEIGHBOURHOOD_SEEDS = ("Ăn dặm | Bánh ăn dặm", "Góc vui chơi | Thú bông")
SELECTED_SOURCES = ("Ăn dặm | Cháo - Súp", "Góc vui chơi | Thú bông")


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Prior and current sales lines appended on their shared columns, repeats kept."""
    return union_transactions(("archive_lines", inputs.archive_lines(spark, folder)),
                              ("basket_lines", inputs.current_lines(spark, folder)))


def dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The category dimension of the catalog."""
    return cat.category_dimension(inputs.catalog(spark, folder))


@dataclass
class GraphParts:
    """Intermediate tables of one graph run, all lazy."""

    multi: DataFrame
    n: Column
    support: DataFrame
    metrics: DataFrame
    edges: DataFrame
    pruned: DataFrame


def build_graph(spark: SparkSession, folder: str, formula: str = "lift", min_cooccur: int = 50,
                only_positive_lift: bool = True, max_outgoing: int = 2,
                max_baskets: int | None = None) -> GraphParts:
    """Chain the graph operators. Without sampling, eligible lines go straight into the per-basket
    category sets (one shuffle by basket); with sampling the distinct basket categories come first.
    N, support and pair counts come from one pass and are checkpointed (the table is bounded by the
    number of categories squared), so every later step reads that small table."""
    tx, dim = transactions(spark, folder), dimension(spark, folder)
    if max_baskets:
        source = gr.sample_baskets(gr.basket_categories(tx, dim), max_baskets)
    else:
        source = gr.eligible_lines(tx, dim)
    multi = gr.multi_category_baskets(source)
    ensure_checkpoint_dir(spark)
    counts = gr.graph_counts(multi).checkpoint()
    n = gr.n_of(counts)
    support = gr.support_of(counts)
    metrics = gr.edge_metrics(gr.pairs_of(counts, min_cooccur), support, n)
    edges = gr.category_edges(metrics, formula, only_positive_lift)
    return GraphParts(multi, n, support, metrics, edges, gr.limit_outgoing(edges, max_outgoing))


def basket_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct eligible categories of every basket of both periods."""
    return gr.basket_categories(transactions(spark, folder), dimension(spark, folder))


def sample_baskets(spark: SparkSession, folder: str, n: int = 5000) -> DataFrame:
    """The basket categories of a repeatable sample of ``n`` baskets."""
    return gr.sample_baskets(basket_categories(spark, folder), n)


def multi_category_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets with two or more eligible categories."""
    return gr.multi_category_baskets(gr.eligible_lines(transactions(spark, folder), dimension(spark, folder)))


def category_support(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-category baskets per category."""
    return build_graph(spark, folder).support


def category_pairs(spark: SparkSession, folder: str, min_cooccur: int = 50) -> DataFrame:
    """Unordered category pairs seen together at least ``min_cooccur`` times."""
    return gr.category_pairs(multi_category_baskets(spark, folder), min_cooccur)


def graph_counts(spark: SparkSession, folder: str) -> DataFrame:
    """N, support and pair counts of the multi-category baskets in one table."""
    return gr.graph_counts(multi_category_baskets(spark, folder))


def category_edge_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Conditional probabilities, lift and basic weight of every kept pair."""
    return build_graph(spark, folder).metrics


def category_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Unpruned basic-weight edges with lift > 1, rounded and ordered."""
    return build_graph(spark, folder, formula="basic").edges


def limit_outgoing_edges(spark: SparkSession, folder: str, max_outgoing: int = 3) -> DataFrame:
    """Basic edges mirrored and cut to each source's best ``max_outgoing``."""
    return gr.limit_outgoing(category_edges(spark, folder), max_outgoing)


def lift_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Pruned lift graph (lift > 1, count_ab ≥ 50, two targets per source), not written."""
    return build_graph(spark, folder).pruned


def category_graph_all_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Lift weights with the lift filter off and min_cooccur 10, pruned to two targets per source."""
    return build_graph(spark, folder, min_cooccur=10, only_positive_lift=False).pruned


def category_graph_sampled(spark: SparkSession, folder: str, n: int = 5000) -> DataFrame:
    """Lift graph on a repeatable sample of n baskets, min_cooccur 10."""
    return build_graph(spark, folder, min_cooccur=10, max_baskets=n).pruned


def category_recommendations(spark: SparkSession, folder: str, topk: int = 10) -> DataFrame:
    """Ranked targets per source of the pruned lift graph."""
    return gr.category_recommendations(lift_graph(spark, folder), topk)


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """N and edge counts before and after pruning of the lift graph."""
    parts = build_graph(spark, folder)
    return gr.graph_summary(parts.n, parts.edges, parts.pruned)


def graph_render_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every counted category with its basket count and display size."""
    return gr.graph_nodes(build_graph(spark, folder).support)


def graph_render_edges(spark: SparkSession, folder: str, max_edges: int = 400) -> DataFrame:
    """The heaviest pruned edges with display value and width."""
    return gr.graph_edges(lift_graph(spark, folder), max_edges)


def category_neighbourhood(spark: SparkSession, folder: str, seeds=NEIGHBOURHOOD_SEEDS, hops: int = 2) -> DataFrame:
    """Categories within ``hops`` undirected edges of the seeds, with distances."""
    ensure_checkpoint_dir(spark)
    return gr.neighbourhood(lift_graph(spark, folder), seeds, hops)


def select_graph_nodes(spark: SparkSession, folder: str, on: str = "edge", column: str = "source",
                       values=SELECTED_SOURCES) -> DataFrame:
    """Graph nodes selected by an attribute list on nodes or edges."""
    parts = build_graph(spark, folder)
    return gr.select_nodes(gr.graph_nodes(parts.support), parts.pruned, on, column, values)


def category_graph_job(spark: SparkSession, folder: str, out_dir: str | None = None, formula: str = "lift",
                       min_cooccur: int = 50, only_positive_lift: bool = True, max_outgoing: int = 2,
                       max_baskets: int | None = None, topk: int = 10) -> DataFrame:
    """Build the category graph and write edges (Parquet), ranked targets per source (JSON) and the run
    summary (JSON): N, undirected edges before pruning, directed edges kept and sources.

    The pruned edges are written first and the other artifacts are read from that table; N, support
    and pair counts are checkpointed, so the basket scan and shuffle run once per job.
    """
    base = out_dir.rstrip("/") if out_dir else work_dir(spark, f"category_graph_{formula}")
    parts = build_graph(spark, folder, formula=formula, min_cooccur=min_cooccur,
                        only_positive_lift=only_positive_lift, max_outgoing=max_outgoing, max_baskets=max_baskets)
    write_table(parts.pruned, f"{base}/edges")
    pruned = read_table(spark, f"{base}/edges")
    write_records(gr.nested_recommendations(gr.category_recommendations(pruned, topk)), f"{base}/recommendations")
    write_records(gr.graph_summary(parts.n, parts.edges, pruned), f"{base}/summary")
    return pruned


def category_graph_lift_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Lift-weighted graph: count_ab ≥ 50, lift > 1, two targets per source."""
    return category_graph_job(spark, folder, out_dir, formula="lift")


def category_graph_basic_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Basic-weighted graph: count_ab ≥ 50, lift > 1, two targets per source."""
    return category_graph_job(spark, folder, out_dir, formula="basic")


# Reference SQL (DuckDB dialect) for the graph queries, built from shared common table expressions.

_DIMENSION_CTE = """
ordered AS (SELECT *, row_number() OVER () AS pos FROM catalog_items),
firsts AS (
  SELECT item_id, arg_min(coalesce(category_l1, 'Unknown'), pos) AS l1,
         arg_min(coalesce(category_l2, 'Unknown'), pos) AS l2,
         CAST(max(coalesce(sale_status, 0)) AS INTEGER) AS sale_status
  FROM ordered GROUP BY item_id),
dim AS (
  SELECT item_id, l1 AS category_l1, l2 AS category_l2, l1 || ' | ' || l2 AS category_key, sale_status,
         list_has_any(regexp_extract_all(strip_accents(lower(l1 || ' ' || l2)), '[\\pL\\pN]+'),
                      ['sua', 'ta', 'milk', 'diaper']) AS is_excluded
  FROM firsts)
"""

CATEGORY_DIMENSION_SQL = "WITH " + _DIMENSION_CTE + " SELECT * FROM dim"

_LINES_CTE = _DIMENSION_CTE + """,
tx AS (SELECT CAST(customer_id AS VARCHAR) AS customer_id, item_id, updated_date FROM archive_lines
       UNION ALL
       SELECT CAST(customer_id AS VARCHAR), item_id, updated_date FROM basket_lines),
bc AS (SELECT DISTINCT tx.customer_id, tx.updated_date, dim.category_key
       FROM tx JOIN dim ON tx.item_id = dim.item_id
       WHERE tx.customer_id IS NOT NULL AND tx.updated_date IS NOT NULL AND dim.sale_status = 1
         AND NOT dim.is_excluded)
"""

_SAMPLE_CTE = """,
keys AS (SELECT DISTINCT customer_id, updated_date,
                customer_id || '|' || strftime(updated_date, '%Y-%m-%d %H:%M:%S.%f') AS k FROM bc),
chosen AS (SELECT customer_id, updated_date FROM keys ORDER BY md5(k), k LIMIT {n}),
bcs AS (SELECT bc.* FROM bc JOIN chosen USING (customer_id, updated_date))
"""

_GRAPH_CTE = """,
multi AS (SELECT customer_id, updated_date, list_sort(list(category_key)) AS categories
          FROM {bc} GROUP BY 1, 2 HAVING count(*) >= 2),
n AS (SELECT count(*) AS n FROM multi),
mc AS (SELECT m.customer_id, m.updated_date, unnest(m.categories) AS category_key FROM multi m),
support AS (SELECT category_key, count(*) AS count_a FROM mc GROUP BY 1),
pairs AS (SELECT x.category_key AS source, y.category_key AS target, count(*) AS count_ab
          FROM mc x JOIN mc y ON x.customer_id = y.customer_id AND x.updated_date = y.updated_date
                           AND x.category_key < y.category_key
          GROUP BY 1, 2 HAVING count(*) >= {min_cooccur}),
metrics AS (
  SELECT p.source, p.target, CAST(p.count_ab AS BIGINT) AS count_ab, CAST(a.count_a AS BIGINT) AS count_a,
         CAST(b.count_a AS BIGINT) AS count_b,
         CAST(p.count_ab AS DOUBLE) / a.count_a AS p_b_given_a, CAST(p.count_ab AS DOUBLE) / b.count_a AS p_a_given_b,
         (CAST(p.count_ab AS DOUBLE) * (SELECT n FROM n)) / (CAST(a.count_a AS DOUBLE) * b.count_a) AS lift
  FROM pairs p JOIN support a ON p.source = a.category_key JOIN support b ON p.target = b.category_key),
weighted AS (
  SELECT *, {weight} AS weight FROM metrics {lift_filter}),
edges AS (
  SELECT source, target, count_ab, count_a, count_b,
         (count_ab * 2000000 + count_a) // (count_a * 2) / 1e6 AS p_b_given_a,
         (count_ab * 2000000 + count_b) // (count_b * 2) / 1e6 AS p_a_given_b,
         floor(lift * 1e6 + 0.5) / 1e6 AS lift, floor(weight * 1e6 + 0.5) / 1e6 AS weight
  FROM weighted),
mirrored AS (
  SELECT source, target, count_ab, count_a, count_b, p_b_given_a, p_a_given_b, lift, weight FROM edges
  UNION ALL
  SELECT target, source, count_ab, count_b, count_a, p_a_given_b, p_b_given_a, lift, weight FROM edges),
pruned AS (
  SELECT * FROM mirrored
  QUALIFY row_number() OVER (PARTITION BY source ORDER BY weight DESC, count_ab DESC, target ASC) <= {max_outgoing})
"""

_BASIC = "ln(CAST(count_ab AS DOUBLE)) * (p_b_given_a + p_a_given_b)"
_LIFT = "ln(CAST(count_ab AS DOUBLE)) * ln(lift) * (p_b_given_a + p_a_given_b)"


def _graph_sql(select: str, weight: str = _LIFT, min_cooccur: int = 50, lift_filter: bool = True,
               max_outgoing: int = 2, sample: int | None = None) -> str:
    sample_part = _SAMPLE_CTE.format(n=sample) if sample else ""
    graph = _GRAPH_CTE.format(bc="bcs" if sample else "bc", min_cooccur=min_cooccur, weight=weight,
                              lift_filter="WHERE lift > 1" if lift_filter else "", max_outgoing=max_outgoing)
    return "WITH " + _LINES_CTE + sample_part + graph + select


BASKET_CATEGORIES_SQL = "WITH " + _LINES_CTE + " SELECT * FROM bc"
SAMPLE_BASKETS_SQL = "WITH " + _LINES_CTE + _SAMPLE_CTE.format(n=5000) + " SELECT * FROM bcs"
MULTI_CATEGORY_BASKETS_SQL = _graph_sql(
    " SELECT customer_id, updated_date, categories, CAST(len(categories) AS INTEGER) AS n_categories FROM multi")
CATEGORY_SUPPORT_SQL = _graph_sql(" SELECT category_key, CAST(count_a AS BIGINT) AS count_a FROM support")
CATEGORY_PAIRS_SQL = _graph_sql(" SELECT source, target, CAST(count_ab AS BIGINT) AS count_ab FROM pairs")
CATEGORY_EDGE_METRICS_SQL = _graph_sql(" SELECT *, " + _BASIC + " AS weight FROM metrics")
CATEGORY_EDGES_SQL = _graph_sql(" SELECT * FROM edges", weight=_BASIC)
LIMIT_OUTGOING_EDGES_SQL = _graph_sql(" SELECT * FROM pruned", weight=_BASIC, max_outgoing=3)
CATEGORY_GRAPH_LIFT_SQL = _graph_sql(" SELECT * FROM pruned")
CATEGORY_GRAPH_BASIC_SQL = _graph_sql(" SELECT * FROM pruned", weight=_BASIC)
CATEGORY_GRAPH_ALL_EDGES_SQL = _graph_sql(" SELECT * FROM pruned", min_cooccur=10, lift_filter=False)
CATEGORY_GRAPH_SAMPLED_SQL = _graph_sql(" SELECT * FROM pruned", min_cooccur=10, sample=5000)
CATEGORY_RECOMMENDATIONS_SQL = _graph_sql("""
 SELECT source AS src,
        CAST(row_number() OVER (PARTITION BY source ORDER BY weight DESC, count_ab DESC, target ASC) AS INTEGER) AS rank,
        target AS dst, weight, lift, p_b_given_a, count_ab FROM pruned""")
GRAPH_SUMMARY_SQL = _graph_sql("""
 SELECT (SELECT n FROM n) AS n_baskets, (SELECT count(*) FROM edges) AS raw_edges,
        (SELECT count(*) FROM pruned) AS kept_edges, (SELECT count(DISTINCT source) FROM pruned) AS sources""")
GRAPH_RENDER_NODES_SQL = _graph_sql(
    " SELECT category_key AS id, CAST(count_a AS BIGINT) AS count, 10 + 2.5 * ln(1 + count_a) AS size FROM support")
GRAPH_RENDER_EDGES_SQL = _graph_sql("""
 SELECT source, target, weight, greatest(weight, 0.0) AS value, 1 + 2 * greatest(weight, 0.0) AS width
 FROM pruned ORDER BY weight DESC, count_ab DESC, source, target LIMIT 400""")
CATEGORY_NEIGHBOURHOOD_SQL = _graph_sql(""",
adj AS (SELECT source AS src, target AS dst FROM pruned UNION SELECT target, source FROM pruned),
seeds AS (SELECT DISTINCT src AS node FROM adj WHERE src IN ('Ăn dặm | Bánh ăn dặm', 'Góc vui chơi | Thú bông')),
hop1 AS (SELECT DISTINCT adj.dst AS node FROM seeds JOIN adj ON seeds.node = adj.src),
hop2 AS (SELECT DISTINCT adj.dst AS node FROM hop1 JOIN adj ON hop1.node = adj.src)
SELECT node, CAST(min(d) AS INTEGER) AS distance FROM (
  SELECT node, 0 AS d FROM seeds UNION ALL SELECT node, 1 FROM hop1 UNION ALL SELECT node, 2 FROM hop2)
GROUP BY node""")
SELECT_GRAPH_NODES_SQL = _graph_sql("""
 SELECT DISTINCT unnest([source, target]) AS node FROM pruned
 WHERE source IN ('Ăn dặm | Cháo - Súp', 'Góc vui chơi | Thú bông')""")
