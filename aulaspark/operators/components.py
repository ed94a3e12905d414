"""Connected components of a graph given as a table of links.

Each pass hangs every node's neighbours on its smallest neighbour, first for
the larger ones and then for the smaller ones, until each node hangs directly on
the smallest node it can reach.  A pass is joins and minima, so a node with very
many links is never gathered in one place; passes grow with the logarithm of the
longest chain.  Each pass is written to the shared work folder.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulaspark.session import write_table


def _hang(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    larger = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
    return larger.join(lowest, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node hangs on one other, which itself hangs on none."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select(F.col("b"), F.lit(0), F.lit(1))
    )
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up > 1 or up + down > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (a, b); a component
    is named by its smallest node.  Links of a node with itself do not count."""
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = write_table(links, "links")
    while not _settled(links):
        links = write_table(_hang(links), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
