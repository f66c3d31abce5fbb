"""Every query with an exact result against its DuckDB reference SQL, on real and odd tables."""

import pytest

from compare import assert_same_rows, duck
from vitrine.plans import (
    audit,
    audit_sql,
    backfill,
    backfill_sql,
    corrections,
    corrections_sql,
    counting,
    counting_sql,
    literal,
    literal_sql,
    reports,
    reports_sql,
    stages,
    windows,
    windows_sql,
)

CASES = [
    (counting.decode_impression_records, counting_sql.DECODED_IMPRESSIONS_SQL),
    (counting.decode_click_records, counting_sql.DECODED_CLICKS_SQL),
    (counting.decode_stage_records, audit_sql.STAGE_DECODE_SQL),
    (counting.invalid_events, counting_sql.QUARANTINE_SQL),
    (counting.aggregation_ids, counting_sql.AGGREGATION_IDS_SQL),
    (counting.business_day, counting_sql.BUSINESS_DAY_SQL),
    (counting.alert_messages, counting_sql.ALERT_MESSAGES_SQL),
    (counting.flatten_impressions, counting_sql.FLAT_IMPRESSIONS_SQL),
    (counting.flatten_clicks, counting_sql.FLAT_CLICKS_SQL),
    (counting.flattened_events, counting_sql.ARRIVAL_ORDER_SQL),
    (counting.partitioned_flattened_events, counting_sql.PARTITIONED_ORDER_SQL),
    (counting.channel_totals, counting_sql.CHANNEL_TOTALS_SQL),
    (counting.product_totals, counting_sql.PRODUCT_TOTALS_SQL),
    (counting.seller_totals, counting_sql.SELLER_TOTALS_SQL),
    (counting.seller_totals_first_seen, counting_sql.FIRST_SEEN_SELLER_TOTALS_SQL),
    (counting.seller_alerts, counting_sql.SELLER_ALERTS_SQL),
    (counting.grain_totals_one_pass, counting_sql.GRAIN_TOTALS_SQL),
    (stages.control_totals, audit_sql.CONTROL_TOTALS_SQL),
    (stages.latest_per_window, audit_sql.LATEST_PER_WINDOW_SQL),
    (stages.latest_published_totals, audit_sql.LATEST_PUBLISHED_SQL),
    (windows.channel_snapshots, windows_sql.CHANNEL_SNAPSHOTS_SQL),
    (windows.product_snapshots, windows_sql.PRODUCT_SNAPSHOTS_SQL),
    (windows.seller_snapshots, windows_sql.SELLER_SNAPSHOTS_SQL),
    (windows.seller_snapshots_with_tail, windows_sql.SELLER_SNAPSHOTS_WITH_TAIL_SQL),
    (windows.running_totals, windows_sql.CHANGELOG_SQL),
    (windows.window_deltas, windows_sql.WINDOW_COUNTS_SQL),
    (windows.late_updates, windows_sql.LATE_ROWS_SQL),
    (windows.snapshot_alerts, windows_sql.SNAPSHOT_ALERTS_SQL),
    (windows.late_event_counts, windows_sql.LATE_COUNTS_SQL),
    (windows.first_alert_window, windows_sql.FIRST_ALERT_SQL),
    (windows.seller_daily_report, windows_sql.SELLER_DAY_REPORT_SQL),
    (windows.seller_snapshots_hourly, windows_sql.HOURLY_SELLER_SNAPSHOTS_SQL),
    (windows.seller_channel_snapshots, windows_sql.SELLER_CHANNEL_SNAPSHOTS_SQL),
    (windows.snapshot_volume, windows_sql.SNAPSHOT_VOLUME_SQL),
    (audit.duplicate_deliveries, audit_sql.DUPLICATES_SQL),
    (audit.dedup_channel_totals, audit_sql.DEDUP_TOTALS_SQL),
    (audit.aggregation_id_collisions, audit_sql.ID_COLLISIONS_SQL),
    (audit.shared_product_sellers, audit_sql.SHARED_PRODUCTS_SQL),
    (audit.display_date_anomalies, audit_sql.DATE_ANOMALIES_SQL),
    (audit.lone_clicks, audit_sql.LONE_CLICKS_SQL),
    (reports.product_ctr_daily, reports_sql.PRODUCT_CTR_SQL),
    (reports.channel_ctr_daily, reports_sql.CHANNEL_CTR_SQL),
    (reports.top_products_per_seller, reports_sql.TOP_PRODUCTS_SQL),
    (reports.top_sellers_per_day, reports_sql.TOP_SELLERS_SQL),
    (reports.hourly_traffic, reports_sql.HOURLY_TRAFFIC_SQL),
    (reports.items_per_event_histogram, reports_sql.ITEMS_HISTOGRAM_SQL),
    (reports.channel_variants, reports_sql.CHANNEL_VARIANTS_SQL),
    (reports.producer_lag_stats, reports_sql.PRODUCER_LAG_SQL),
    (reports.alert_threshold_sweep, reports_sql.THRESHOLD_SWEEP_SQL),
    (reports.ignored_click_items, reports_sql.IGNORED_CLICK_ITEMS_SQL),
    (reports.key_skew_report, reports_sql.KEY_SKEW_SQL),
    (literal.literal_flatten, counting_sql.LITERAL_FLATTEN_SQL),
    (literal.literal_channel_totals, counting_sql.LITERAL_CHANNEL_TOTALS_SQL),
    (literal.literal_product_snapshots, literal_sql.LITERAL_PRODUCT_SNAPSHOTS_SQL),
    (literal.literal_seller_snapshots, literal_sql.LITERAL_SELLER_SNAPSHOTS_SQL),
    (literal.literal_alerts, literal_sql.LITERAL_ALERTS_SQL),
    (literal.literal_exact_seller_diff, literal_sql.LITERAL_SELLER_DRIFT_SQL),
    (corrections.published_total_regressions, corrections_sql.REGRESSIONS_SQL),
    (corrections.correct_published_totals, corrections_sql.CORRECTIONS_SQL),
    (corrections.seller_day_restatements, corrections_sql.RESTATEMENTS_SQL),
    (corrections.clean_event_history, corrections_sql.CLEAN_HISTORY_SQL),
    (backfill.archive_backfill, backfill_sql.ARCHIVE_CHANNEL_TOTALS_SQL),
    (backfill.backfill_and_live_totals, backfill_sql.COMBINED_SELLER_TOTALS_SQL),
    (backfill.expire_old_days, backfill_sql.RETAINED_DAYS_SQL),
    (backfill.merge_channel_totals, backfill_sql.MERGED_CHANNEL_TOTALS_SQL),
]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, duck(data_dir)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, tables, query, sql):
    data_dir, con = tables
    assert_same_rows(query(spark, data_dir), con, sql)
