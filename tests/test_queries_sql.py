"""Batch queries against the SQL of their results beside them, on sf0.01 and the odd tables."""

import pytest

from compare import assert_same, data_dir
from thermoflow.plans import fleet, ingest, jobs, lines, reports, rolling, routing

PAIRS = {
    "rolling_max": (rolling.rolling_max_query, rolling.ROLLING_MAX_SQL),
    "rolling_max_by": (rolling.rolling_max_by_query, rolling.ROLLING_MAX_BY_SQL),
    "rolling_max_latest": (rolling.rolling_max_latest_query, rolling.ROLLING_MAX_LATEST_SQL),
    "key_by_normalized": (rolling.key_by_normalized_query, rolling.KEY_BY_NORMALIZED_SQL),
    "rolling_reduce": (rolling.rolling_reduce_query, rolling.ROLLING_REDUCE_SQL),
    "running_level": (rolling.running_level_query, rolling.RUNNING_LEVEL_SQL),
    "latest_state_upsert": (rolling.latest_state_upsert_query, rolling.LATEST_STATE_UPSERT_SQL),
    "rolling_max_alerts": (rolling.rolling_max_alerts_query, rolling.ROLLING_MAX_ALERTS_SQL),
    "late_readings": (rolling.late_readings_query, rolling.LATE_READINGS_SQL),
    "split_tags": (routing.split_tags_query, routing.SPLIT_TAGS_SQL),
    "select_tags_high": (routing.select_tags_high_query, routing.SELECT_TAGS_HIGH_SQL),
    "co_map": (routing.co_map_query, routing.CO_MAP_SQL),
    "temperature_alerts": (routing.temperature_alerts_query, routing.TEMPERATURE_ALERTS_SQL),
    "parse_readings": (ingest.parse_readings_query, ingest.PARSE_READINGS_SQL),
    "parse_readings_whitespace": (ingest.parse_readings_whitespace_query, ingest.PARSE_READINGS_WHITESPACE_SQL),
    "validate_reading_lines": (ingest.validate_reading_lines_query, ingest.VALIDATE_READING_LINES_SQL),
    "order_lines": (ingest.order_lines_query, ingest.ORDER_LINES_SQL),
    "ingest_reading_files": (ingest.ingest_reading_files_query, ingest.INGEST_READING_FILES_SQL),
    "from_records": (ingest.from_records_query, ingest.FROM_RECORDS_SQL),
    "read_custom": (ingest.read_custom_query, ingest.READ_CUSTOM_SQL),
    "dedupe_kafka_replays": (ingest.dedupe_kafka_replays_query, ingest.DEDUPE_KAFKA_REPLAYS_SQL),
    "line_length": (lines.line_length_query, lines.LINE_LENGTH_SQL),
    "tokenize": (lines.tokenize_query, lines.TOKENIZE_SQL),
    "filter_prefix": (lines.filter_prefix_query, lines.FILTER_PREFIX_SQL),
    "project_temperature": (lines.project_temperature_query, lines.PROJECT_TEMPERATURE_SQL),
    "render_records": (lines.render_records_query, lines.RENDER_RECORDS_SQL),
    "render_tuples": (lines.render_tuples_query, lines.RENDER_TUPLES_SQL),
    "write_labelled": (lines.write_labelled_query, lines.WRITE_LABELLED_SQL),
    "collection_echo_job": (jobs.collection_echo_job_query, jobs.COLLECTION_ECHO_JOB_SQL),
    "line_basics_job": (jobs.line_basics_job_query, jobs.LINE_BASICS_JOB_SQL),
    "rolling_max_job": (jobs.rolling_max_job_query, jobs.ROLLING_MAX_JOB_SQL),
    "rolling_reduce_job": (jobs.rolling_reduce_job_query, jobs.ROLLING_REDUCE_JOB_SQL),
    "high_split_job": (jobs.high_split_job_query, jobs.HIGH_SPLIT_JOB_SQL),
    "connect_alerts_job": (jobs.connect_alerts_job_query, jobs.CONNECT_ALERTS_JOB_SQL),
    "hourly_summary_job": (reports.hourly_summary_job_query, reports.HOURLY_SUMMARY_SQL),
    "high_episodes_job": (reports.high_episodes_job_query, reports.HIGH_EPISODES_SQL),
    "manual_check_job": (reports.manual_check_job_query, reports.MANUAL_CHECK_SQL),
    "word_count_job": (reports.word_count_job_query, reports.WORD_COUNT_SQL),
    "note_search_job": (reports.note_search_job_query, reports.NOTE_SEARCH_SQL),
    "hot_together_job": (fleet.hot_together_job_query, fleet.HOT_TOGETHER_SQL),
    "sensor_inventory_job": (fleet.sensor_inventory_job_query, fleet.SENSOR_INVENTORY_SQL),
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, name, sf):
    fn, sql = PAIRS[name]
    tables = data_dir(sf)
    assert_same(fn(spark, tables), sql, tables) >= 0
