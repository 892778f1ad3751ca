"""Self-join a corpus on the Jaccard similarity of word n-grams, aggregated per document.

Identical shingle sets are deduplicated first. Chosen Path hashing assigns similar sets to common
buckets, and each bucket is searched by brute force: sketches select the candidates, which are then
verified exactly. A large bucket is split into blocks, and each pair of blocks is a *tile* that fits
in one task. A pair that shares several buckets is assigned only to the largest, so links are
counted in place and never materialized as rows. Links within a clique of near-duplicates are
counted without comparison. If only the classes are needed, pairs already connected by a first pass
within the blocks are skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from editpulse.llm.batches import to_bytes_and_offsets, map_text_batches
from editpulse.llm.chosen_path import ChosenPaths
from editpulse.llm.cliques import CLIQUE_SCHEMA, find_cliques, find_clusters
from editpulse.llm.corpus import texts_by_id, with_texts
from editpulse.llm.shingles import (
    SKETCH_SIZE,
    SUMMARY_SCHEMA,
    intersection_sizes,
    find_component_roots,
    jaccard_similarities,
    summarise,
)
from editpulse.operators.components import connected_components
from editpulse.operators.joins import skew_aware_join
from editpulse.operators.ranking import top_n_per_group
from editpulse.session import shuffle_partitions
from editpulse.storage.parquet import empty_table
from editpulse.storage.workspace import materialize

# Approximate limit on the shingles per block, regardless of how few sets it contains.
SHINGLES_PER_BLOCK = 500_000

_TILE_KEYS = ["bucket", "low", "high"]
_LINK_SCHEMA = "doc_id bigint, root bigint, reached bigint"

_CoreFinder = Callable[[DataFrame, DataFrame, int, float], DataFrame]


def _with_cores(buckets: DataFrame, cliques: DataFrame) -> DataFrame:
    """Add each bucket's largest clique as `core`, and count its `inner` and `outer` blocks."""
    bucket_cliques = (
        buckets.filter(F.col("blocks") > 1)
        .join(cliques, "doc_id")
        .groupBy("bucket", "clique")
    )
    cores = top_n_per_group(
        bucket_cliques.count(), ["bucket"], 1, [F.desc("count"), "clique"]
    )
    cores = materialize(
        cores.select("bucket", F.col("clique").alias("core"), "count"), "cores"
    )
    core_fraction = F.zeroifnull("count") / F.col("size")
    return buckets.join(cores, "bucket", "left").withColumns(
        {
            "inner": F.ceil(core_fraction * F.col("blocks")),
            "outer": F.ceil((1 - core_fraction) * F.col("blocks")),
        }
    )


def _tiles(buckets: DataFrame, sets: DataFrame, cliques: DataFrame) -> DataFrame:
    """Replicate each set to every tile it belongs to, with its clique and `earlier` buckets.

    A bucket's core blocks are numbered last and are never paired with each other.
    """
    entry = F.struct(
        (-F.col("size")).alias("order"), "bucket", "core", "inner", "outer"
    )
    entries = F.sort_array(F.collect_list(entry)).alias("entries")
    buckets_by_doc = _with_cores(buckets, cliques).groupBy("doc_id").agg(entries)
    members = buckets_by_doc.join(sets, "doc_id").join(cliques, "doc_id", "left")
    members = members.select("*", F.posexplode("entries").alias("at", "entry"))

    inner = F.col("entry.inner")
    outer = F.col("entry.outer")
    id_hash = F.xxhash64("doc_id")
    in_core = F.col("clique") == F.col("entry.core")
    num_tiles = F.when(in_core, outer).otherwise(outer + inner)
    earlier = F.array_append(F.slice("entries.bucket", 1, F.col("at")), F.col("clique"))
    members = members.select(
        "doc_id",
        "copies",
        "sketch",
        "entry.bucket",
        F.array_compact(earlier).alias("earlier"),
        F.when(in_core, outer + F.pmod(id_hash, inner))
        .otherwise(F.pmod(id_hash, outer))
        .alias("block"),
        F.explode(F.when(num_tiles > 0, F.sequence(F.lit(0), num_tiles - 1))).alias(
            "other"
        ),
    )
    tile_columns = {
        "low": F.least("block", "other"),
        "high": F.greatest("block", "other"),
    }
    return members.withColumns(tile_columns).drop("other")


def _deduplicate_tile_pairs(
    tile: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both blocks' row indices and a mask of pairs sharing no earlier bucket or clique."""
    block = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
    )
    earlier = pc.list_flatten(tile["earlier"]).to_numpy()
    overlap = intersection_sizes(
        earlier, pc.list_value_length(tile["earlier"]).to_numpy(), left, right
    )
    return left, right, (overlap == 0) & (left[:, None] != right)


@dataclass(frozen=True)
class _BruteForceVerifier:
    width: int
    threshold: float
    min_matches: int

    def screen(self, tile: pa.Table) -> pa.Table:
        """Keep rows with a close sketch match among the pairs assigned to this tile."""
        left, right, pair_mask = _deduplicate_tile_pairs(tile)
        sketches = to_bytes_and_offsets(tile["sketch"].combine_chunks())[0].reshape(
            -1, SKETCH_SIZE
        )
        is_candidate = np.zeros(len(tile), bool)
        for row, row_mask in zip(left, pair_mask):
            others = right[row_mask]
            matches = others[
                (sketches[others] == sketches[row]).sum(axis=1) >= self.min_matches
            ]
            is_candidate[matches] = True
            is_candidate[row] |= len(matches) > 0
        return tile.drop_columns("sketch").filter(is_candidate)

    def verify(self, tile: pa.Table) -> pa.Table:
        """Return the linked document count and component root of each set linked in this tile."""
        left, right, pair_mask = _deduplicate_tile_pairs(tile)
        similarity = jaccard_similarities(
            tile["text"].combine_chunks(), self.width, left, right
        )
        adjacency = np.zeros((len(tile), len(tile)), bool)
        adjacency[np.ix_(left, right)] = pair_mask & (similarity >= self.threshold)
        adjacency |= adjacency.T
        ids = tile["doc_id"].to_numpy()
        link_counts = adjacency @ tile["copies"].to_numpy()
        links = pa.table(
            {
                "doc_id": ids,
                "root": ids[find_component_roots(adjacency)],
                "reached": link_counts,
            }
        )
        return links.filter(link_counts > 0)


def _apply_per_tile(rows: DataFrame, func, schema) -> DataFrame:
    # An explicit partition count stops Spark from coalescing small but compute-heavy tiles.
    partitioned = rows.repartition(shuffle_partitions(rows.sparkSession), *_TILE_KEYS)
    return partitioned.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: func(tile), schema
    )


def _clique_links(cliques: DataFrame, sets: DataFrame) -> DataFrame:
    members = cliques.join(sets.select("doc_id", "copies"), "doc_id")
    totals = members.groupBy("clique").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("all")
    )
    link_count = (F.col("all") - F.col("copies")).alias("reached")
    return members.join(materialize(totals, "totals"), "clique").select(
        "doc_id", "root", link_count
    )


def _find_similarity_links(
    sets: DataFrame,
    texts: DataFrame,
    paths: ChosenPaths,
    width: int,
    find_cores: _CoreFinder,
) -> DataFrame:
    """Return partial link counts (`reached`) per set, each with a `root` in the same class."""
    load_factor = F.greatest(
        F.col("size") / paths.small_bucket, F.col("shingles") / SHINGLES_PER_BLOCK
    )
    buckets = paths.buckets(sets.select("doc_id", "shingles", "sketch"))
    buckets = materialize(
        buckets.withColumn("blocks", F.ceil(load_factor)), "final-buckets"
    )
    oversized_buckets = buckets.filter(F.col("blocks") > 1)
    cliques = empty_table(sets.sparkSession, StructType.fromDDL(CLIQUE_SCHEMA))
    if not oversized_buckets.isEmpty():
        cliques = materialize(
            find_cores(oversized_buckets, texts, width, paths.threshold), "cliques"
        )

    verifier = _BruteForceVerifier(width, paths.threshold, paths.min_matches)
    tiles = _tiles(buckets, sets, cliques)
    candidates = materialize(
        _apply_per_tile(tiles, verifier.screen, tiles.drop("sketch").schema), "likely"
    )
    verified = _apply_per_tile(
        with_texts(candidates, texts), verifier.verify, _LINK_SCHEMA
    )
    return verified.union(_clique_links(cliques, sets))


def _similarity_join(
    docs: DataFrame, paths: ChosenPaths, width: int, find_cores: _CoreFinder
) -> DataFrame:
    """Return each document's class and link count, treating all sets in a core as linked."""
    texts = texts_by_id(docs)
    summaries = map_text_batches(texts, partial(summarise, width=width), SUMMARY_SCHEMA)
    summaries = materialize(summaries, "summaries")
    identical_sets = summaries.filter(F.col("shingles") > 0).groupBy(
        "fingerprint", "shingles", "sketch"
    )
    sets = identical_sets.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    sets = materialize(sets, "sets")

    links = materialize(
        _find_similarity_links(sets, texts, paths, width, find_cores), "links"
    )
    components = connected_components(links.select("doc_id", "root").toDF("a", "b"))
    link_counts = links.groupBy("doc_id").agg(F.sum("reached").alias("reached"))
    linked_sets = link_counts.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id"
    )
    assignments = sets.join(linked_sets, "doc_id", "left").select(
        "fingerprint",
        F.coalesce("component", "doc_id").alias("class_id"),
        (F.col("copies") - 1 + F.zeroifnull("reached")).alias("n_links"),
    )
    assignments = materialize(assignments.filter(F.col("n_links") > 0), "classes")
    class_id = F.coalesce("class_id", "doc_id")
    return skew_aware_join(summaries, assignments, ["fingerprint"], "left").select(
        "doc_id",
        class_id.alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
        (class_id == F.col("doc_id")).alias("kept"),
    )


def similar_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.99,
    block_size: int = 512,
) -> DataFrame:
    """Link documents whose `width`-word shingle sets have Jaccard similarity of at least `threshold`.

    Returns one row per document with `doc_id`, `n_links` (the number of other documents linked to
    it), `class_id` (the smallest id in its connected component) and `kept` (whether that id is its
    own). There are no false positives. A pair exactly at the threshold is found with probability
    `recall`, and more similar pairs with higher probability.

    A text shorter than `width` is linked to those with the same words. Null, empty and blank texts
    have no links. Rows with a null id are dropped, duplicate ids count once, and other columns are
    ignored.
    """
    return _similarity_join(
        docs, ChosenPaths(threshold, recall, block_size), width, find_cliques
    )


def similarity_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.99,
    block_size: int = 512,
) -> DataFrame:
    """Return `doc_id`, `class_id` and `kept` as in `similar_documents`, with the same guarantees.

    Prefer this function for deduplication. Because links are not counted, a large cluster of
    near-duplicates is resolved block by block even if only a small fraction of its pairs are similar.

    Each null, empty or blank text forms its own class. Rows with a null id are dropped, duplicate
    ids count once, and other columns are ignored.
    """
    paths = ChosenPaths(threshold, recall, block_size)
    return _similarity_join(docs, paths, width, find_clusters).drop("n_links")
