"""Stable product identities: connected components of names and links.

Names and links that ever appear on the same product row belong to one identity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.operators.bronze import BRONZE_CTES
from stockroom.operators.components import connected_components


def name_link_edges(product: DataFrame) -> DataFrame:
    """Distinct (name, link) pairs of rows that carry both."""
    return product.filter(F.col("name").isNotNull() & F.col("link").isNotNull()).select("name", "link").distinct()


def link_components(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Label every name and link with the least link of its component.

    Returns ``(name_labels, link_labels)`` with columns (name, label) and
    (link, label).
    """
    # links sort before names, so the least node of a component is its least link
    nodes = edges.select(F.concat(F.lit("0"), "link").alias("a"), F.concat(F.lit("1"), "name").alias("b"))
    labels = connected_components(nodes).select("node", F.substring("component", 2, 2**31 - 1).alias("label"))
    of = lambda kind, column: labels.filter(F.col("node").startswith(kind)).select(F.substring("node", 2, 2**31 - 1).alias(column), "label")
    return of("1", "name"), of("0", "link")


def product_identity_links(product: DataFrame) -> DataFrame:
    """One row per name: its identity (least link of its component) and component sizes."""
    names = product.filter(F.col("name").isNotNull()).select("name").distinct()
    name_label, link_label = link_components(name_link_edges(product))
    links_per = link_label.groupBy("label").agg(F.count(F.lit(1)).alias("links"))
    names_per = name_label.groupBy("label").agg(F.count(F.lit(1)).alias("names"))
    labelled = names.join(name_label, "name", "left")
    out = labelled.join(links_per, "label", "left").join(names_per, "label", "left")
    return out.select(
        "name",
        F.col("label").alias("identity"),
        F.coalesce("links", F.lit(0)).cast("bigint").alias("links"),
        F.coalesce("names", F.lit(1)).cast("bigint").alias("names"),
    )


# DuckDB oracle: reachability over the undirected name-link graph by a recursive
# union (duplicates removed, so it stops), then the least link and the counts of
# names and links reachable from each name.
PRODUCT_IDENTITY_LINKS_SQL = BRONZE_CTES.replace("WITH ", "WITH RECURSIVE ", 1) + """, e AS (
  SELECT DISTINCT name, link FROM bronze_product WHERE name IS NOT NULL AND link IS NOT NULL
), arcs AS (
  SELECT 'n' || name AS a, 'l' || link AS b FROM e
  UNION SELECT 'l' || link, 'n' || name FROM e
), nodes AS (
  SELECT DISTINCT 'n' || name AS v FROM bronze_product WHERE name IS NOT NULL
), reach(src, dst) AS (
  SELECT v, v FROM nodes
  UNION
  SELECT r.src, arcs.b FROM reach r JOIN arcs ON arcs.a = r.dst
)
SELECT substr(src, 2) AS name,
  min(CASE WHEN dst[1] = 'l' THEN substr(dst, 2) END COLLATE "C") AS identity,
  CAST(count(DISTINCT CASE WHEN dst[1] = 'l' THEN dst END) AS BIGINT) AS links,
  CAST(count(DISTINCT CASE WHEN dst[1] = 'n' THEN dst END) AS BIGINT) AS names
FROM reach GROUP BY src
"""
