"""Bucket similar sets with the Chosen Path algorithm (Christiani, Pagh and Sivertsen, 2018).

Each run starts with all sets in one bucket. A bucket samples `1 / threshold` sketch positions on
average and, for each position, partitions its sets by their token at that position. A pair at the
similarity threshold therefore shares one sub-bucket on average, while less similar pairs are
quickly separated. Splitting stops when a bucket is small or too homogeneous to shrink further.

Deeper runs are more likely to miss a pair. Runs are repeated until the recall, computed from the
depths actually reached, meets the target.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.llm.shingles import SKETCH_SIZE
from editpulse.operators.joins import prefilter
from editpulse.session import overridden
from editpulse.storage.workspace import materialize

# Split buckets this many times between size counts, because counting requires a shuffle.
SPLITS_PER_COUNT = 4

# Number of pairs sampled to estimate the similarity within a large bucket.
_SAMPLED_PAIRS = 4


@dataclass(frozen=True)
class ChosenPaths:
    """Finds each pair with similarity >= `threshold` with probability at least `recall`."""

    threshold: float
    recall: float
    small_bucket: int
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0.2 <= self.threshold <= 1 and 0 < self.recall < 1 and self.small_bucket > 0
        ):
            raise ValueError(
                "Need a threshold from 0.2 to 1, a recall below 1 and a bucket size."
            )

    @property
    def min_matches(self) -> int:
        """Minimum matching tokens for exact comparison; uses 10% of the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._match_chances()), (1 - self.recall) / 10)
        )

    def chance_of_finding(self, depths: list[int]) -> float:
        """Return a lower bound on recall at the similarity threshold for runs of these depths."""
        similarity = np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE
        branches, extra_prob = divmod(1 / self.threshold, 1)
        miss_probs = [np.zeros_like(similarity)]
        for _ in range(max(depths, default=0)):
            branch_miss = 1 - similarity * (1 - miss_probs[-1])
            miss_probs.append(
                branch_miss**branches * (1 - extra_prob + extra_prob * branch_miss)
            )
        hit_probs = self._match_chances() * (
            1 - math.prod(miss_probs[depth] for depth in depths)
        )
        return float(hit_probs[self.min_matches :].sum())

    def buckets(self, sketches: DataFrame) -> DataFrame:
        """Return one row per `doc_id` and shared leaf `bucket`, with `size` and total `shingles`.

        `sketches` is a materialised table of `doc_id`, `shingles` and `sketch`. A bucket's id is a
        hash of its members, so identical buckets reached by different paths are deduplicated.
        """
        depths: list[int] = []
        leaves: list[DataFrame] = []
        while self.chance_of_finding(depths) < self.recall:
            expected_depth = max([2 * SPLITS_PER_COUNT, *depths])
            n_runs = 1
            while (
                self.chance_of_finding(depths + [expected_depth] * n_runs) < self.recall
            ):
                n_runs += 1
            new_leaves, new_depths = self._run_together(
                sketches, range(len(depths), len(depths) + n_runs)
            )
            leaves += new_leaves
            depths += new_depths
        return reduce(DataFrame.union, leaves).distinct()

    def _match_chances(self) -> np.ndarray:
        n, p = SKETCH_SIZE, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)], float
        )

    def _run_together(
        self, sketches: DataFrame, runs: range
    ) -> tuple[list[DataFrame], list[int]]:
        """Execute a batch of runs and return their leaf buckets and the depth of each run."""
        frontier = sketches.withColumn("run", F.explode(F.lit(list(runs))))
        frontier = frontier.withColumn("path", F.xxhash64(F.lit(self.seed), "run"))
        depths, active_runs, leaves = dict.fromkeys(runs, 0), list(runs), []
        while active_runs:
            depths |= {run: depths[run] + SPLITS_PER_COUNT for run in active_runs}
            for _ in range(SPLITS_PER_COUNT):
                frontier = self._split(frontier)
            members = _filter_shared_buckets(frontier)
            large = members.filter(F.col("size") > self.small_bucket).select(
                "doc_id", "run", "path"
            )
            if large.isEmpty():
                leaves.append(members)
                break
            large = large.join(prefilter(sketches, large, ["doc_id"]), "doc_id")
            paths_to_split = materialize(self._diverse(large), "diverse")
            active_runs = [
                row.run for row in paths_to_split.select("run").distinct().collect()
            ]
            leaves.append(
                members.join(paths_to_split, "path", "anti") if active_runs else members
            )
            frontier = large.join(paths_to_split, "path", "semi")
        columns = ["doc_id", "bucket", "size", "shingles"]
        return [leaf.select(*columns) for leaf in leaves], list(depths.values())

    def _split(self, frontier: DataFrame) -> DataFrame:
        branches, extra_prob = divmod(1 / self.threshold, 1)
        has_extra_branch = F.pmod(F.xxhash64("path"), F.lit(1 << 20)) < extra_prob * (
            1 << 20
        )
        branch = F.explode(
            F.sequence(F.lit(1), int(branches) + has_extra_branch.cast("int"))
        )
        position = (
            F.pmod(F.xxhash64("path", "branch"), F.lit(SKETCH_SIZE)).cast("int") + 1
        )
        child_path = F.xxhash64("path", "branch", F.substring("sketch", position, 1))
        return (
            frontier.withColumn("branch", branch)
            .withColumn("path", child_path)
            .drop("branch")
        )

    def _diverse(self, members: DataFrame) -> DataFrame:
        """Return buckets whose estimated mean similarity is low enough to justify splitting."""

        def sample_sketch(seed: int) -> Column:
            return F.min_by("sketch", F.xxhash64("doc_id", "path", F.lit(seed)))

        def count_matches(a: Column, b: Column) -> Column:
            positions = F.sequence(F.lit(1), F.lit(SKETCH_SIZE))
            matching = F.filter(
                positions, lambda i: F.substring(a, i, 1) == F.substring(b, i, 1)
            )
            return F.size(matching)

        n_matches = sum(
            count_matches(sample_sketch(2 * i), sample_sketch(2 * i + 1))
            for i in range(_SAMPLED_PAIRS)
        )
        similarity = (n_matches / (_SAMPLED_PAIRS * SKETCH_SIZE)).alias("similarity")
        buckets = members.groupBy("run", "path").agg(similarity)
        return buckets.filter(F.col("similarity") < 0.9 * self.threshold).select(
            "run", "path"
        )


def _shared_paths(frontier: DataFrame) -> DataFrame:
    """Return paths shared by multiple sets. These are rare, so count using only the `path` key."""
    shared_counts = frontier.groupBy("path").count().filter(F.col("count") > 1)
    # AQE coalesces by byte size, so these narrow rows would give a task too many keys for memory.
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with overridden(frontier.sparkSession, no_coalesce_conf):
        return materialize(shared_counts.select("path"), "shared-paths")


def _filter_shared_buckets(frontier: DataFrame) -> DataFrame:
    """Drop singleton buckets and return the remaining members with their bucket statistics."""
    shared = _shared_paths(frontier)
    members = prefilter(
        frontier.select("run", "path", "doc_id", "shingles"), shared, ["path"]
    )
    members = materialize(members.join(shared, "path", "semi"), "members")
    buckets = members.groupBy("run", "path").agg(
        F.bit_xor(F.xxhash64("doc_id")).alias("bucket"),
        F.count("*").alias("size"),
        F.sum("shingles").alias("shingles"),
    )
    assignments = members.select("path", "doc_id").join(
        buckets.filter(F.col("size") > 1), "path"
    )
    return materialize(assignments, "buckets")
