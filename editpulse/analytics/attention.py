"""Graph analytics over editors' page-to-page transitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.records import is_human_edit, has_page_key
from editpulse.functions.times import MINUTE, WINDOW_SECONDS, event_date, has_event_time
from editpulse.operators.components import connected_components
from editpulse.operators.joins import skew_aware_join
from editpulse.operators.numbering import collision_free_hash
from editpulse.operators.ordering import with_neighbours
from editpulse.operators.pagerank import page_rank
from editpulse.schemas import PAGE_KEYS
from editpulse.sources.tables import EDITS
from editpulse.storage.workspace import materialize


def _human_page_edits(edits: DataFrame) -> DataFrame:
    human_edits = edits.filter(has_page_key() & is_human_edit() & has_event_time())
    return human_edits.select("record_id", "user", "timestamp", *PAGE_KEYS)


def _assign_node_ids(
    edits: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct pages and the edits with a `node` id, so graphs need not store titles."""
    pages = materialize(edits.select(*keys).distinct(), "pages")
    node_id = collision_free_hash(pages)
    return pages.withColumn("node", node_id), edits.withColumn("node", node_id)


def _transition_edges(
    node_edits: DataFrame, keys: Sequence[str], max_gap_seconds: int
) -> DataFrame:
    """Return `source`/`target` edges for consecutive edits on different nodes within the max gap."""
    order_cols = ("timestamp", "record_id")
    is_within_gap = F.col("timestamp") - F.col("previous.timestamp") <= max_gap_seconds
    return (
        with_neighbours(node_edits.select(*keys, *order_cols, "node"), keys, order_cols)
        .filter(is_within_gap & (F.col("node") != F.col("previous.node")))
        .select(F.col("previous.node").alias("source"), F.col("node").alias("target"))
    )


def daily_page_clusters(
    edits: DataFrame, max_gap_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Cluster pages per UTC date, linking those one human edited within `max_gap_seconds`.

    Each cluster is a connected component, labelled with its smallest page key. Linking only
    consecutive edits is sufficient, since other pairs within the gap are connected transitively.
    """
    daily_page_keys = ["event_date", *PAGE_KEYS]
    pages, node_edits = _assign_node_ids(
        _human_page_edits(edits).withColumn("event_date", event_date()), daily_page_keys
    )
    edges = _transition_edges(node_edits, ["event_date", "user"], max_gap_seconds)

    members = pages.join(connected_components(edges.toDF("a", "b")), "node").drop(
        "node"
    )
    members = materialize(members, "cluster-members")
    label = F.struct(
        F.col("wiki").alias("cluster_wiki"), F.col("title").alias("cluster_title")
    )
    clusters = members.groupBy("component").agg(
        F.min(label).alias("name"), F.count("*").alias("cluster_pages")
    )
    return skew_aware_join(members, clusters, ["component"]).select(
        *daily_page_keys, "name.*", "cluster_pages"
    )


def attention_scores(
    edits: DataFrame, max_gap_seconds: int = 30 * MINUTE, iterations: int = 20
) -> DataFrame:
    """Compute PageRank over human editors' page transitions within `max_gap_seconds`."""
    pages, node_edits = _assign_node_ids(_human_page_edits(edits), PAGE_KEYS)
    transitions = _transition_edges(node_edits, ["user"], max_gap_seconds)
    edges = transitions.groupBy("source", "target").agg(F.count("*").alias("weight"))
    return pages.join(page_rank(edges, iterations), "node").select(
        *PAGE_KEYS, "in_weight", "score"
    )


def coedited_title_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily clusters of co-edited pages over the full edit history."""
    return daily_page_clusters(EDITS.read(spark, data_dir))


def page_attention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by PageRank over editor transitions in the full edit history."""
    return attention_scores(EDITS.read(spark, data_dir))
