"""Every job of the library by name, for the command-line runner."""

from __future__ import annotations

from hirelake.plans import ingestion, lake, legacy, postings, recovery, skill_events, streams

JOBS = {
    # posting topic, batch
    "parse_postings": postings.parse_postings_job,
    "gold_projection": postings.gold_projection,
    "flat_view": postings.flat_view,
    "published_to_timestamp": postings.published_to_timestamp,
    "dead_letter_causes": postings.dead_letter_causes,
    "gold_contract_split": postings.gold_contract_split,
    "dedup_by_key": postings.dedup_by_key,
    "posting_delivery_stats": postings.posting_delivery_stats,
    "preview_rows": postings.preview_rows,
    "jobs_by_company": postings.jobs_by_company,
    "top_companies": postings.top_companies,
    "company_distinct_postings": postings.company_distinct_postings,
    "top_companies_distinct": postings.top_companies_distinct,
    "remote_vs_onsite": postings.remote_vs_onsite,
    "salary_ranges_by_currency": postings.salary_ranges_by_currency,
    "posting_trend_daily": postings.posting_trend_daily,
    "posting_freshness": postings.posting_freshness,
    "payload_field_profile": postings.payload_field_profile,
    "salary_min_above_max": postings.salary_min_above_max,
    "quality_checks": postings.quality_checks,
    "layer_counts": postings.layer_counts,
    "batch_ingestion_metrics": postings.batch_ingestion_metrics,
    # serving table
    "gold_upsert_merge": postings.gold_upsert_merge,
    "gold_incremental_fold": postings.gold_incremental_fold,
    "gold_history": postings.gold_history,
    "gold_topic_audit": postings.gold_topic_audit,
    "gold_compaction": streams.gold_compaction,
    "silver_compaction": streams.silver_compaction,
    "stream_lag_monitor": streams.stream_lag_monitor,
    "gold_legacy_backfill": legacy.gold_legacy_backfill,
    "recent_gold": postings.recent_gold,
    # skills
    "skill_flag_report": postings.skill_flag_report,
    "skill_serving_table": postings.skill_serving_table,
    "postings_with_skills": postings.postings_with_skills,
    "skill_demand_by_company": postings.skill_demand_by_company,
    "skill_cooccurrence": postings.skill_cooccurrence,
    "salary_by_skill": postings.salary_by_skill,
    "skill_trend_weekly": postings.skill_trend_weekly,
    "parse_skill_events": skill_events.parse_skill_events_job,
    "skill_event_latest": skill_events.skill_event_latest,
    "skill_event_counts": skill_events.skill_event_counts,
    # approximate reports and the classifier
    "approx_daily_distinct_postings": postings.approx_daily_distinct_postings,
    "approx_distinct_postings_by_company": postings.approx_distinct_postings_by_company,
    "approx_salary_quantiles": postings.approx_salary_quantiles,
    "approx_top_companies": postings.approx_top_companies,
    "remote_work_classifier": postings.remote_work_classifier,
    # ingestion
    "fetch_request_plan": ingestion.fetch_request_plan,
    "follow_page_cursors": ingestion.follow_page_cursors,
    "page_unnest": ingestion.page_unnest,
    "bad_page_shapes": ingestion.bad_page_shapes,
    "failed_poll_runs": ingestion.failed_poll_runs,
    "poll_run_monitor": ingestion.poll_run_monitor,
    "republish_lost_postings": recovery.republish_lost_postings,
    "redrive_dead_letters": recovery.redrive_dead_letters,
    "backfill_crawl_to_topic": recovery.backfill_crawl_to_topic,
    "ingest_api_to_topic": ingestion.ingest_api_to_topic,
    "keyed_publish": ingestion.keyed_publish,
    "postings_by_country": ingestion.postings_by_country,
    "partitioned_silver_from_pages": ingestion.partitioned_silver_from_pages,
    "live_api_paged_scan": ingestion.live_api_paged_scan,
    # older dump files
    "legacy_json_scan": legacy.legacy_json_scan,
    "legacy_corrupt_records": legacy.legacy_corrupt_records,
    "dedup_audit": legacy.dedup_audit,
    "legacy_file_dedup": legacy.legacy_file_dedup,
    "legacy_to_silver": legacy.legacy_to_silver,
    # streams
    "stream_replay_earliest": streams.stream_replay_earliest,
    "stream_tail_latest": streams.stream_tail_latest,
    "rate_limited_batches": streams.rate_limited_batches,
    "stream_bronze_layer": streams.stream_bronze_layer,
    "stream_dead_letter_layer": streams.stream_dead_letter_layer,
    "stream_silver_layer": streams.stream_silver_layer,
    "stream_gold_upsert": streams.stream_gold_upsert,
    "stream_postings_to_lake": streams.stream_postings_to_lake,
    "lake_job_runs": streams.lake_job_runs,
    "stream_restart_resume": streams.stream_restart_resume,
    "stream_company_counts": streams.stream_company_counts,
    "stream_skill_counts": streams.stream_skill_counts,
    "skill_event_stream_append": streams.skill_event_stream_append,
    "stream_batch_metrics": streams.stream_batch_metrics,
    # lake
    "bronze_table_read": lake.bronze_table_read,
    "lake_catalog": lake.lake_catalog,
    "silver_by_ingestion_date": lake.silver_by_ingestion_date,
    "rebuild_from_bronze": lake.rebuild_from_bronze,
}
