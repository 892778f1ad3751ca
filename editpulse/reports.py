"""Registry of the reports that can be run against a data directory, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from editpulse.analytics import (
    attention,
    churn,
    disputes,
    editors,
    frequency,
    history,
    renames,
    rollups,
    trends,
    velocity,
    wikis,
)
from editpulse.estimates import (
    distinct,
    heavy_pages,
    known_pages,
    lag_quantiles,
    page_counts,
)
from editpulse.models import bots, continuation, forecast, rhythms
from editpulse.plans import (
    backfill,
    batch_views,
    compaction,
    deduplication,
    end_to_end,
    incremental,
    restatement,
)
from editpulse.quality import (
    completeness,
    epoch_folders,
    feed_connections,
    feed_losses,
    feed_schema,
    latency,
    lateness,
    live_counts,
    outages,
    raw_files,
    shard_load,
    spellings,
)
from editpulse.serving import (
    catalog,
    current_counts,
    cutover,
    dashboard,
    health,
    lists,
    live,
    retention,
)
from editpulse.sources import payloads
from editpulse.streaming import (
    active_editors,
    feed_replays,
    followups,
    ingestion,
    landing,
    leaderboard,
    page_state,
    page_windows,
    recording,
    running_totals,
    sessions,
    silences,
    speed_layer,
    spike_alerts,
)

Report = Callable[[SparkSession, str], DataFrame]

_ALL_REPORTS = (
    payloads.stream_decode_records,
    active_editors.stream_approx_active_editors,
    feed_replays.stream_feed_deduplicate,
    followups.stream_new_page_followups,
    ingestion.ingest_feed_to_stream,
    landing.land_stream_to_raw_history,
    leaderboard.stream_top_wikis_each_window,
    page_state.stream_page_latest_state,
    page_windows.stream_title_closed_windows,
    recording.stream_to_typed_history,
    running_totals.stream_running_totals,
    sessions.stream_editor_sessions,
    silences.stream_wiki_silences,
    speed_layer.speed_layer_live_service,
    speed_layer.speed_layer_restart,
    speed_layer.speed_layer_sliding_counts,
    speed_layer.speed_layer_start_at_latest,
    spike_alerts.stream_title_spike_alerts,
    backfill.sliding_counts_backfill,
    backfill.speed_epoch_rebuild,
    batch_views.batch_layer_views,
    batch_views.raw_date_range_counts,
    compaction.raw_history_compaction,
    deduplication.history_deduplicate,
    end_to_end.feed_to_serving_end_to_end,
    incremental.batch_views_incremental_merge,
    restatement.daily_counts_late_restatement,
    catalog.serving_catalog_setup,
    current_counts.speed_view_upsert,
    retention.speed_epoch_retention,
    cutover.batch_speed_cutover_totals,
    dashboard.dashboard_headline_figures,
    dashboard.dashboard_panels,
    health.layer_freshness,
    lists.serving_json_lists,
    lists.serving_merged_top,
    live.live_vs_history_by_wiki,
    live.speed_top_complete_window,
    completeness.history_field_completeness,
    epoch_folders.speed_epoch_audit,
    feed_connections.feed_connection_report,
    feed_losses.feed_lost_events,
    feed_schema.feed_schema_drift,
    latency.latency_by_ingest_rate,
    lateness.late_record_loss,
    live_counts.live_count_shortfall,
    outages.ingest_outages,
    raw_files.delivery_reconciliation,
    raw_files.raw_delivery_audit,
    shard_load.shard_key_load,
    spellings.title_spelling_variants,
    attention.coedited_title_clusters,
    attention.page_attention_rank,
    churn.page_size_churn,
    disputes.back_and_forth_edits,
    editors.editor_peak_velocity,
    editors.editor_retention_cohorts,
    editors.wiki_editor_overlap,
    frequency.title_edit_frequency,
    history.top_titles_per_wiki,
    renames.title_history_across_renames,
    renames.title_rename_chains,
    rollups.edit_count_cube,
    rollups.edits_by_local_hour,
    rollups.language_family_rollup,
    trends.cross_wiki_trending_titles,
    trends.title_burst_episodes,
    trends.trending_titles_every_window,
    velocity.title_decayed_heat,
    velocity.title_velocity_at_each_edit,
    velocity.trending_titles_vs_history,
    wikis.wiki_activity_mix,
    wikis.wiki_daily_leaderboard,
    wikis.wiki_hourly_anomalies,
    wikis.wiki_live_window_percentile,
    distinct.approx_distinct_per_wiki,
    distinct.approx_rolling_editors,
    heavy_pages.approx_heavy_titles,
    known_pages.approx_never_seen_titles,
    lag_quantiles.approx_arrival_lag_quantiles,
    page_counts.approx_title_history_lookup,
    bots.bot_account_classifier,
    continuation.title_trend_continuation,
    forecast.wiki_volume_forecast,
    rhythms.wiki_rhythm_clusters,
)

REPORTS: dict[str, Report] = {report.__name__: report for report in _ALL_REPORTS}
