"""Each job against SQL stating what it returns, run by DuckDB over the same tables."""

import pytest

from tests.support import assert_same_rows, data_dir, sql_rows
from tunesmith import jobs
from tunesmith.plans import graphs, keyed, lake, listening, quality
from tunesmith.plans import warehouse as wh
from tunesmith.sources import csv_events

# (job, SQL, column left out of the comparison because its values are free)
CASES = [
    (jobs.daily_active_listeners, listening.DAILY_ACTIVE_LISTENERS_SQL, None),
    (jobs.hourly_plays_by_level, listening.HOURLY_PLAYS_BY_LEVEL_SQL, None),
    (jobs.listener_state_plays, listening.LISTENER_STATE_PLAYS_SQL, None),
    (jobs.user_agent_platforms, listening.USER_AGENT_PLATFORMS_SQL, None),
    (jobs.top_songs_per_user, listening.TOP_SONGS_PER_USER_SQL, None),
    (jobs.repeat_plays_in_session, listening.REPEAT_PLAYS_IN_SESSION_SQL, None),
    (jobs.listening_time_per_user_day, listening.LISTENING_TIME_PER_USER_DAY_SQL, None),
    (jobs.session_summary, listening.SESSION_SUMMARY_SQL, None),
    (jobs.sessionize_by_gap, listening.SESSIONIZE_BY_GAP_SQL, None),
    (jobs.user_level_history, listening.USER_LEVEL_HISTORY_SQL, None),
    (jobs.weekly_cohort_retention, listening.WEEKLY_COHORT_RETENTION_SQL, None),
    (jobs.upgrade_conversion, listening.UPGRADE_CONVERSION_SQL, None),
    (jobs.keyed_table_from_declaration, keyed.LISTENERS_PER_LOCATION_SQL, None),
    (jobs.weekly_song_chart, listening.WEEKLY_SONG_CHART_SQL, None),
    (jobs.dashboard_cube, listening.DASHBOARD_CUBE_SQL, None),
    (jobs.peak_concurrent_plays, listening.PEAK_CONCURRENT_PLAYS_SQL, None),
    (jobs.artist_royalty_statement, lake.ARTIST_ROYALTY_STATEMENT_SQL, None),
    (jobs.duplicate_log_rows, quality.DUPLICATE_LOG_ROWS_SQL, None),
    (jobs.late_arrivals, quality.LATE_ARRIVALS_SQL, None),
    (jobs.page_status_counts, quality.PAGE_STATUS_COUNTS_SQL, None),
    (jobs.session_item_gaps, quality.SESSION_ITEM_GAPS_SQL, None),
    (jobs.unmatched_plays, quality.UNMATCHED_PLAYS_SQL, None),
    (jobs.catalog_conflicts, quality.CATALOG_CONFLICTS_SQL, None),
    (jobs.artist_join_fanout, quality.ARTIST_JOIN_FANOUT_SQL, None),
    (jobs.song_transition_counts, graphs.SONG_TRANSITION_COUNTS_SQL, None),
    (jobs.stage_log_events, wh.STAGED_EVENTS_SQL, None),
    (jobs.malformed_log_lines, wh.REJECTED_LINES_SQL, None),
    (jobs.stage_song_catalog, wh.STAGED_SONGS_SQL, None),
    (jobs.warehouse_songplays, wh.WAREHOUSE_SONGPLAYS_SQL, None),
    (jobs.warehouse_users, wh.WAREHOUSE_USERS_SQL, None),
    (jobs.warehouse_songs, wh.WAREHOUSE_SONGS_SQL, None),
    (jobs.warehouse_artists, wh.WAREHOUSE_ARTISTS_SQL, None),
    (jobs.warehouse_time, wh.WAREHOUSE_TIME_SQL, None),
    (jobs.top_listeners, wh.TOP_LISTENERS_SQL, None),
    (jobs.busiest_hours, wh.BUSIEST_HOURS_SQL, None),
    (jobs.matched_songplays, wh.MATCHED_SONGPLAYS_SQL, None),
    (jobs.check_not_null, wh.CHECK_NOT_NULL_SQL, None),
    (jobs.check_widths, wh.CHECK_WIDTHS_SQL, None),
    (jobs.check_primary_keys, wh.CHECK_PRIMARY_KEYS_SQL, None),
    (jobs.check_foreign_keys, wh.CHECK_FOREIGN_KEYS_SQL, None),
    (jobs.lake_songs, lake.LAKE_SONGS_SQL, None),
    (jobs.lake_artists, lake.LAKE_ARTISTS_SQL, None),
    (jobs.lake_users, lake.LAKE_USERS_SQL, None),
    (jobs.lake_time, lake.LAKE_TIME_SQL, None),
    (jobs.lake_songplays, lake.LAKE_SONGPLAYS_WITHOUT_IDS_SQL, "songplay_id"),
    (jobs.plays_per_user, lake.PLAYS_PER_USER_SQL, None),
    (jobs.top_artists, lake.TOP_ARTISTS_SQL, None),
    (jobs.song_ranking, lake.SONG_RANKING_SQL, None),
    (jobs.play_trends, lake.PLAY_TRENDS_SQL, None),
    (jobs.csv_event_scan, csv_events.CSV_EVENT_SCAN_SQL, None),
    (jobs.play_extract, keyed.PLAY_EXTRACT_SQL, None),
    (jobs.play_extract_line_count, keyed.PLAY_EXTRACT_LINE_COUNT_SQL, None),
    (jobs.songs_per_session, keyed.SONGS_PER_SESSION_SQL, None),
    (jobs.songs_per_user_per_session, keyed.SONGS_PER_USER_PER_SESSION_SQL, None),
    (jobs.songs_per_user, keyed.SONGS_PER_USER_SQL, None),
    (jobs.keyed_etl, keyed.KEYED_ROW_COUNTS_SQL, None),
    (jobs.keyed_incremental_load, keyed.KEYED_ROW_COUNTS_SQL, None),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,free_column", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql, free_column):
    base = data_dir(scale)
    df = job(spark, base)
    if free_column:
        df = df.drop(free_column)
    assert_same_rows(df.collect(), sql_rows(base, sql))


@pytest.mark.parametrize("scale", ["odd"])
def test_lake_fact_ids_are_unique(spark, scale):
    fact = jobs.lake_songplays(spark, data_dir(scale))
    assert fact.select("songplay_id").distinct().count() == fact.count()


def test_play_extract_round_trip_is_exact(spark):
    base = data_dir("odd")
    back = jobs.play_extract_csv_roundtrip(spark, base)
    original = jobs.play_extract(spark, base).drop("file_name", "line_no")
    assert_same_rows(back.collect(), original.collect())
