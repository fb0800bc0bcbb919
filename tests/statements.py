"""Map each query that can be expressed in SQL to its equivalent SQL statement."""

from desklens.queries import (
    analysis,
    changes,
    customers,
    dashboard,
    estimates,
    etl,
    intake,
    links,
    performance,
    sla,
    streams,
    volume,
)

SQL_BY_QUERY = {
    etl.ticket_etl: etl.PROCESSED_TICKETS_SQL,
    etl.daily_metrics_mart: etl.DAILY_METRICS_SQL,
    etl.category_metrics_mart: etl.CATEGORY_METRICS_SQL,
    etl.raw_ticket_load: etl.DATASET_STATISTICS_SQL,
    etl.end_to_end_run: etl.RECONCILIATION_SQL,
    etl.nightly_publish: etl.PUBLISHED_CATEGORIES_SQL,
    etl.daily_backfill_restart: etl.DAY_FOLDERS_SQL,
    analysis.analysis_report: analysis.ANALYSIS_REPORT_SQL,
    analysis.insights_summary: analysis.INSIGHTS_SUMMARY_SQL,
    analysis.count_by_category: analysis.COUNT_BY_CATEGORY_SQL,
    analysis.count_by_priority: analysis.COUNT_BY_PRIORITY_SQL,
    analysis.top_categories: analysis.TOP_CATEGORIES_SQL,
    analysis.category_ranking: analysis.CATEGORY_RANKING_SQL,
    analysis.hourly_pattern: analysis.HOURLY_PATTERN_SQL,
    analysis.avg_resolution_by_priority: analysis.AVG_RESOLUTION_BY_PRIORITY_SQL,
    analysis.avg_whole_hours_by_priority: analysis.AVG_WHOLE_HOURS_BY_PRIORITY_SQL,
    analysis.sla_by_priority: analysis.SLA_BY_PRIORITY_SQL,
    analysis.sla_pivot: analysis.SLA_PIVOT_SQL,
    analysis.breach_rate_by_priority: analysis.BREACH_RATE_BY_PRIORITY_SQL,
    analysis.closure_funnel: analysis.CLOSURE_FUNNEL_SQL,
    analysis.ticket_preview: analysis.TICKET_PREVIEW_SQL,
    dashboard.dashboard_refresh: dashboard.DASHBOARD_SERIES_SQL,
    dashboard.dashboard_session: dashboard.PAGE_INDEX_SQL,
    dashboard.dashboard_kpis: dashboard.DASHBOARD_KPIS_SQL,
    dashboard.dashboard_detail_rows: dashboard.DETAIL_ROWS_SQL,
    dashboard.distinct_priorities: dashboard.DISTINCT_PRIORITIES_SQL,
    dashboard.kpi_cube: dashboard.KPI_CUBE_SQL,
    intake.inbox_ingest: intake.INBOX_VERDICTS_SQL,
    intake.ticket_validation: intake.RULE_VIOLATIONS_SQL,
    intake.ticket_cleanup: intake.CLEAN_TICKETS_SQL,
    intake.ticket_column_profile: intake.COLUMN_PROFILE_SQL,
    changes.ticket_upsert: changes.CURRENT_TICKETS_SQL,
    changes.incremental_daily_metrics: changes.CURRENT_DAILY_METRICS_SQL,
    changes.incremental_processed_tickets: changes.CURRENT_PROCESSED_TICKETS_SQL,
    changes.ticket_status_history: changes.STATUS_HISTORY_SQL,
    changes.daily_status_counts: changes.DAILY_STATUS_COUNTS_SQL,
    changes.feed_audit: changes.FEED_FAULTS_SQL,
    changes.sla_restatement: changes.SLA_RESTATEMENT_SQL,
    changes.status_transitions: changes.STATUS_TRANSITIONS_SQL,
    changes.reopen_escalation_rates: changes.REOPEN_ESCALATION_RATES_SQL,
    changes.triage_corrections: changes.TRIAGE_CORRECTIONS_SQL,
    sla.breached_tickets: sla.BREACHED_TICKETS_SQL,
    sla.open_ticket_watchlist: sla.WATCHLIST_SQL,
    sla.backlog_aging: sla.BACKLOG_AGING_SQL,
    sla.daily_backlog: sla.DAILY_BACKLOG_SQL,
    sla.rolling_breach_rate: sla.ROLLING_BREACH_RATE_SQL,
    sla.breach_rate_change: sla.BREACH_RATE_CHANGE_SQL,
    sla.sla_limit_what_if: sla.LIMIT_WHAT_IF_SQL,
    sla.plan_sla_compliance: sla.PLAN_COMPLIANCE_SQL,
    sla.business_hours_sla: sla.BUSINESS_HOURS_SLA_SQL,
    sla.sla_attainment_curve: sla.ATTAINMENT_CURVE_SQL,
    performance.resolution_percentiles: performance.RESOLUTION_PERCENTILES_SQL,
    performance.resolution_survival: performance.RESOLUTION_SURVIVAL_SQL,
    performance.slowest_tickets: performance.SLOWEST_TICKETS_SQL,
    performance.satisfaction_and_breaches_by_category: performance.SATISFACTION_AND_BREACHES_SQL,
    performance.satisfaction_by_sla_status: performance.SATISFACTION_BY_SLA_STATUS_SQL,
    performance.satisfaction_delay_fit: performance.SATISFACTION_DELAY_FIT_SQL,
    volume.weekly_category_trend: volume.WEEKLY_CATEGORY_TREND_SQL,
    volume.weekday_hour_load: volume.WEEKDAY_HOUR_LOAD_SQL,
    volume.local_hour_pattern: volume.LOCAL_HOUR_PATTERN_SQL,
    volume.volume_spikes: volume.VOLUME_SPIKES_SQL,
    volume.error_code_impact: volume.ERROR_CODE_IMPACT_SQL,
    customers.customer_metrics: customers.CUSTOMER_METRICS_SQL,
    customers.customer_scorecard: customers.CUSTOMER_SCORECARD_SQL,
    customers.top_breached_customers: customers.TOP_BREACHED_CUSTOMERS_SQL,
    customers.customer_concentration: customers.CUSTOMER_CONCENTRATION_SQL,
    customers.customer_cohorts: customers.CUSTOMER_COHORTS_SQL,
    customers.customer_breach_streaks: customers.BREACH_STREAKS_SQL,
    customers.customer_peak_open_tickets: customers.PEAK_OPEN_TICKETS_SQL,
    customers.repeat_contacts: customers.REPEAT_CONTACTS_SQL,
    customers.double_submissions: customers.DOUBLE_SUBMISSIONS_SQL,
    customers.account_tree_rollup: customers.ACCOUNT_TREE_ROLLUP_SQL,
    links.incident_clusters: links.INCIDENT_CLUSTERS_SQL,
    links.duplicate_chain_masters: links.DUPLICATE_CHAIN_MASTERS_SQL,
    estimates.review_sample: estimates.REVIEW_SAMPLE_SQL,
    streams.stream_enrich: streams.ENRICHED_TICKETS_SQL,
    streams.stream_daily_metrics: streams.DATED_METRICS_SQL,
    streams.stream_customer_metrics: customers.CUSTOMER_METRICS_SQL,
    streams.stream_sliding_volume: streams.SLIDING_VOLUME_SQL,
    streams.stream_contact_sessions: streams.CONTACT_SESSIONS_SQL,
    streams.stream_ticket_upsert: streams.LATEST_TICKETS_SQL,
    streams.stream_dashboard_kpis: streams.CURRENT_FIGURES_SQL,
    streams.stream_breach_alerts: streams.BREACH_ALERTS_SQL,
    streams.stream_pickup_times: streams.PICKUP_TIMES_SQL,
    streams.stream_late_updates: streams.FEED_FRESHNESS_SQL,
}
