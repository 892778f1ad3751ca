"""Resolve rename chains to their final titles, preserving edit history across page moves."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, VariantType

from editpulse.functions.raw_filters import may_contain_word
from editpulse.functions.records import has_page_key
from editpulse.functions.times import has_event_time
from editpulse.operators.chains import resolve_chains
from editpulse.operators.joins import prefilter
from editpulse.operators.json_objects import VARIANT_SETTINGS, variant_string_or_null
from editpulse.operators.ordering import (
    with_range_slices,
    min_aggregate,
    with_preceding_aggregates,
)
from editpulse.schemas import PAGE_KEYS, struct_of
from editpulse.session import overridden
from editpulse.sources.feed import parse_feed_events
from editpulse.sources.tables import EDITS, FEED_LINES
from editpulse.storage.workspace import materialize

# Tie-break order for events with the same title and second: move in, edit, move out.
_ARRIVAL, _EDIT, _DEPARTURE = range(3)

_MOVE_EVENT = struct_of(
    meta=struct_of(id=VariantType()),
    wiki=VariantType(),
    title=VariantType(),
    timestamp=LongType(),
    log_type=StringType(),
    log_params=struct_of(target=VariantType()),
)


def parse_page_moves(lines: DataFrame) -> DataFrame:
    """Parse and deduplicate complete rename events: `event_id`, page key, `target`, `timestamp`."""
    is_move = (F.col("event.log_type") == "move") & (F.col("event.timestamp") > 0)
    moves = (
        parse_feed_events(
            lines.filter(may_contain_word(F.col("line"), "move")), _MOVE_EVENT
        )
        .filter(is_move)
        .select(
            "line_id",
            "event.timestamp",
            variant_string_or_null(F.col("event.meta.id")).alias("event_id"),
            variant_string_or_null(F.col("event.wiki")).alias("wiki"),
            variant_string_or_null(F.col("event.title")).alias("title"),
            variant_string_or_null(F.col("event.log_params.target")).alias("target"),
        )
        .dropna()
    )
    first_record = F.min(F.struct("line_id", *PAGE_KEYS, "target", "timestamp")).alias(
        "first"
    )
    deduplicated = (
        moves.groupBy("event_id")
        .agg(first_record)
        .select("event_id", "first.*")
        .drop("line_id")
    )
    with overridden(lines.sparkSession, VARIANT_SETTINGS):
        return materialize(deduplicated, "moves")


def _link_successive_moves(moves: DataFrame) -> DataFrame:
    """Return each move as `node`, with its target as `value` and the `next` move from that title.

    A move is outgoing for its source title and incoming for its target. Scanning each title's
    events newest first, an incoming move's successor is the earliest outgoing move seen so far.
    """
    outgoing = moves.select(
        *PAGE_KEYS, "timestamp", "event_id", F.lit(False).alias("is_arrival")
    )
    incoming = moves.select("wiki", "target", "timestamp", "event_id", F.lit(True))
    newest_first = [F.desc("timestamp"), F.desc("event_id"), F.desc("is_arrival")]
    timelines = with_range_slices(outgoing.union(incoming), [*PAGE_KEYS, *newest_first])
    outgoing_move = F.when(~F.col("is_arrival"), F.struct("timestamp", "event_id"))
    return (
        with_preceding_aggregates(
            timelines, PAGE_KEYS, newest_first, successor=min_aggregate(outgoing_move)
        )
        .filter("is_arrival")
        .select("event_id", "title", "successor.event_id")
        .toDF("node", "value", "next")
    )


def resolve_final_titles(lines: DataFrame) -> DataFrame:
    """Return each rename with the page's final title and the number of `hops` to reach it."""
    moves = parse_page_moves(lines)
    final_titles = resolve_chains(_link_successive_moves(moves)).toDF(
        "event_id", "final_title", "hops"
    )
    return moves.join(final_titles, "event_id")


def history_across_renames(lines: DataFrame, edits: DataFrame) -> DataFrame:
    """Compute `total_edits` per final title, including `inherited_edits` from earlier titles.

    An edit is attributed to the next move out of its title, even one in the same second. Later
    edits under that title belong to a different page, as do edits made before the second in which
    the page moved to that title.
    """
    moves = materialize(resolve_final_titles(lines).drop("hops"), "followed-moves")
    affected_titles = moves.select(*PAGE_KEYS).union(moves.select("wiki", "target"))
    per_second_counts = (
        prefilter(
            edits.filter(has_page_key() & has_event_time()), affected_titles, PAGE_KEYS
        )
        .groupBy(*PAGE_KEYS, "timestamp")
        .agg(F.count("*").alias("edits"))
    )
    incoming = moves.select(
        "wiki", F.col("target").alias("title"), "timestamp", "event_id"
    )
    outgoing = moves.drop("target").withColumn("edits", F.lit(0))
    events_by_step = {
        _ARRIVAL: incoming,
        _EDIT: per_second_counts,
        _DEPARTURE: outgoing,
    }
    events = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [df.withColumn("step", F.lit(step)) for step, df in events_by_step.items()],
    )
    newest_first = [F.desc("timestamp"), F.desc("step"), F.desc("event_id")]
    timelines = with_range_slices(events, [*PAGE_KEYS, *newest_first])
    is_incoming = (F.col("step") == _ARRIVAL).alias("arrives")
    move = F.when(
        F.col("step") != _EDIT,
        F.struct("timestamp", "event_id", is_incoming, "final_title"),
    )
    is_overwritten = (F.col("step") == _EDIT) & F.col("next_move.arrives").eqNullSafe(
        True
    )
    current_title = F.coalesce("final_title", "next_move.final_title", "title")
    inherited_edits = F.when(F.col("title") != current_title, F.col("edits")).otherwise(
        0
    )
    return (
        with_preceding_aggregates(
            timelines, PAGE_KEYS, newest_first, next_move=min_aggregate(move)
        )
        .filter(~is_incoming & ~is_overwritten)
        .groupBy("wiki", current_title.alias("title"))
        .agg(
            F.count("event_id").alias("moves"),
            F.sum("edits").alias("total_edits"),
            F.sum(inherited_edits).alias("inherited_edits"),
        )
        .filter(F.col("moves") > 0)
    )


def title_rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each rename in the retained feed to its final title."""
    return resolve_final_titles(FEED_LINES.read(spark, data_dir)).drop("timestamp")


def title_history_across_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time edit counts for each page renamed in the retained feed."""
    return history_across_renames(
        FEED_LINES.read(spark, data_dir), EDITS.read(spark, data_dir)
    )
