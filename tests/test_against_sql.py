"""Compare every job expressible in SQL with its DuckDB reference query on sample, edge-case and empty tables."""

import pytest

from quipuline.plans.bank import (
    compensation,
    contention,
    journals,
    log_reports,
    messages,
    network,
    recovery,
    requests,
    restarts,
    saga_reports,
    sagas,
    transactions,
    transfers,
)
from quipuline.plans.bank import lookups as bank_lookups
from quipuline.plans.bank import sql as bank_sql
from quipuline.plans.quality import duplicates, integrity, profiles
from quipuline.plans.quality import sql as quality_sql
from quipuline.plans.retail import (
    customer_intake,
    customer_reports,
    orders,
    product_reports,
)
from quipuline.plans.retail import generate as retail_generate
from quipuline.plans.retail import loading as retail_loading
from quipuline.plans.retail import sql as retail_sql
from quipuline.plans.sales import lookups, upkeep
from quipuline.plans.sales import loading as sales_loading
from quipuline.plans.sales import reports as sales_reports
from quipuline.plans.sales import sql as sales_sql
from quipuline.streaming import sales as sales_streams
from quipuline.streaming import sql as stream_sql
from quipuline.streaming import transactions as transaction_streams
from quipuline.streaming import transfers as transfer_streams
from tests.support import assert_matches_sql

JOBS_AND_SQL = [
    (product_reports.top_products_by_city_month, retail_sql.TOP_PRODUCTS_BY_CITY_MONTH),
    (product_reports.monthly_product_sales, retail_sql.MONTHLY_PRODUCT_SALES),
    (product_reports.products_bought_together, retail_sql.PRODUCTS_BOUGHT_TOGETHER),
    (customer_reports.count_city_customers, retail_sql.COUNT_CITY_CUSTOMERS),
    (customer_reports.active_customers, retail_sql.ACTIVE_CUSTOMERS),
    (customer_reports.customer_orders, retail_sql.CUSTOMER_ORDERS),
    (customer_reports.orders_per_customer, retail_sql.ORDERS_PER_CUSTOMER),
    (customer_reports.order_count_subquery, retail_sql.ORDERS_PER_CUSTOMER),
    (customer_reports.big_spenders, retail_sql.BIG_SPENDERS),
    (customer_reports.big_spenders_subquery, retail_sql.BIG_SPENDERS),
    (customer_reports.order_line_report, retail_sql.ORDER_LINE_REPORT),
    (customer_reports.rank_customers, retail_sql.CUSTOMER_RANKING),
    (customer_reports.customer_value_summary, retail_sql.CUSTOMER_VALUE_SUMMARY),
    (retail_loading.load_retail_tables, retail_sql.LOAD_COUNTS),
    (retail_loading.cluster_retail_tables, retail_sql.RETAIL_TABLE_COUNTS),
    (retail_generate.generate_retail_data, retail_sql.GENERATED_ORDER_LINES),
    (customer_intake.append_new_customers, retail_sql.CUSTOMERS_AFTER_APPEND),
    (customer_intake.merge_customer_changes, retail_sql.CUSTOMERS_AFTER_MERGE),
    (orders.place_orders, retail_sql.PLACED_ORDERS),
    (orders.place_orders_lines, retail_sql.PLACED_LINES),
    (orders.place_orders_stock, retail_sql.STOCK_AFTER_PLACEMENT),
    (orders.order_totals, retail_sql.ORDER_TOTALS),
    (orders.refresh_order_totals, retail_sql.REFRESHED_ORDERS),
    (orders.order_stock_report, retail_sql.ORDER_STOCK_REPORT),
    (sales_loading.migrate_sales_to_ranges, sales_sql.MIGRATED_SALES),
    (sales_loading.load_sales_incrementally, sales_sql.BATCH_TOTALS),
    (upkeep.add_month_partition, sales_sql.ADDED_MONTHS),
    (upkeep.expire_old_partitions, sales_sql.RETENTION_REPORT),
    (upkeep.maintain_hybrid_sales, sales_sql.HYBRID_MAINTENANCE_REPORT),
    (upkeep.partition_row_counts, sales_sql.PARTITION_ROW_COUNTS),
    (lookups.sales_between, sales_sql.SALES_BETWEEN),
    (lookups.sales_period_summary, sales_sql.SALES_PERIOD_SUMMARY),
    (lookups.branch_sales_on_day, sales_sql.BRANCH_SALES_ON_DAY),
    (lookups.recent_customer_sales, sales_sql.RECENT_CUSTOMER_SALES),
    (lookups.lookup_product_sales, sales_sql.PRODUCT_SALES),
    (sales_reports.sales_rollup, sales_sql.SALES_ROLLUP),
    (sales_reports.recent_sales_all_customers, sales_sql.RECENT_SALES_ALL_CUSTOMERS),
    (sales_reports.sales_calendar, sales_sql.SALES_CALENDAR),
    (sales_reports.sale_discounts, sales_sql.SALE_DISCOUNTS),
    (requests.unknown_accounts, bank_sql.UNKNOWN_ACCOUNTS),
    (transfers.post_transfers, bank_sql.POSTED_TRANSFERS),
    (transfers.post_transfers_journal, bank_sql.TRANSFER_JOURNAL),
    (transfers.post_transfers_balances, bank_sql.BALANCES_AFTER_POSTING),
    (transactions.decide_votes, bank_sql.VOTE_DECISIONS),
    (transactions.transaction_audit, bank_sql.TRANSACTION_AUDIT),
    (recovery.confirm_transactions, bank_sql.BALANCES_AFTER_COMMIT),
    (recovery.abort_transactions, bank_sql.LOG_AFTER_ABORT),
    (recovery.recover_open_transactions, bank_sql.RECOVERY_PLAN),
    (messages.transfer_notices, bank_sql.TRANSFER_NOTICES),
    (sagas.run_sagas_balances, bank_sql.BALANCES_AFTER_SAGAS),
    (compensation.compensate_sagas, bank_sql.COMPENSATED_SAGAS),
    (compensation.compensate_sagas_balances, bank_sql.BALANCES_AFTER_COMPENSATION),
    (restarts.plan_saga_restarts, bank_sql.SAGA_RESTARTS),
    (restarts.finish_interrupted_sagas, bank_sql.FINISHED_SAGAS),
    (restarts.journal_saga_recovery, bank_sql.RECOVERY_EVENTS),
    (journals.backfill_saga_journal, bank_sql.SAGA_JOURNAL),
    (journals.consolidate_movements, bank_sql.CONSOLIDATED_MOVEMENTS),
    (bank_lookups.available_balances, bank_sql.AVAILABLE_BALANCES),
    (bank_lookups.lookup_transactions, bank_sql.TRANSACTION_LOOKUP),
    (saga_reports.latest_saga_steps, bank_sql.LATEST_SAGA_STEPS),
    (saga_reports.audit_saga_money, bank_sql.SAGA_MONEY_FINDINGS),
    (saga_reports.saga_step_report, bank_sql.SAGA_STEP_REPORT),
    (log_reports.latest_log_entries, bank_sql.LATEST_LOG_ENTRIES),
    (log_reports.search_log_text, bank_sql.LOG_TEXT_MATCHES),
    (log_reports.signed_balance, bank_sql.SIGNED_BALANCES),
    (log_reports.reconcile_branches, bank_sql.BRANCH_RECONCILIATION),
    (log_reports.account_statements, bank_sql.ACCOUNT_STATEMENTS),
    (log_reports.interbranch_daily_positions, bank_sql.INTERBRANCH_DAILY_POSITIONS),
    (contention.account_lock_contention, bank_sql.ACCOUNT_LOCK_CONTENTION),
    (contention.blocked_legs, bank_sql.BLOCKED_LEGS),
    (network.crossing_transfers, bank_sql.CROSSING_TRANSFERS),
    (network.deadlock_victims, bank_sql.DEADLOCK_VICTIMS),
    (network.deadlock_cycles, bank_sql.DEADLOCK_CYCLES),
    (integrity.check_required_values, quality_sql.MISSING_VALUES),
    (integrity.check_value_rules, quality_sql.RULE_VIOLATIONS),
    (integrity.check_unique_keys, quality_sql.DUPLICATE_KEYS),
    (integrity.check_references, quality_sql.ORPHANS),
    (integrity.check_widths, quality_sql.OVERSIZED_VALUES),
    (duplicates.find_duplicate_customers, quality_sql.DUPLICATE_CUSTOMERS),
    (duplicates.find_repeated_sales, quality_sql.DUPLICATE_SALES),
    (duplicates.find_mistyped_transactions, quality_sql.MISTYPED_TRANSACTIONS),
    (profiles.table_counts, quality_sql.TABLE_COUNTS),
    (profiles.profile_columns, quality_sql.COLUMN_PROFILES),
    (sales_streams.stream_sales_into_partitions, sales_sql.PARTITIONED_SALES),
    (sales_streams.stream_branch_daily_sales, stream_sql.BRANCH_DAILY_SALES),
    (sales_streams.stream_top_products, stream_sql.BEST_SELLERS),
    (transfer_streams.stream_post_transfers, stream_sql.AUTHORIZATIONS),
    (transfer_streams.stream_request_bursts, stream_sql.REQUEST_BURSTS),
    (transaction_streams.stream_vote_decisions, stream_sql.VOTE_TALLIES),
    (transaction_streams.stream_match_legs, stream_sql.MATCHED_LEGS),
]
SQL_BY_JOB = dict(JOBS_AND_SQL)

SKEW_HANDLING_JOBS = [
    customer_reports.customer_value_summary,
    orders.place_orders,
    transfers.post_transfers,
    compensation.compensate_sagas,
    saga_reports.saga_step_report,
    log_reports.account_statements,
    contention.account_lock_contention,
    contention.blocked_legs,
    network.deadlock_cycles,
]


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, any_dir, job):
    assert_matches_sql(job(spark, any_dir), any_dir, SQL_BY_JOB[job])


@pytest.mark.parametrize("job", SKEW_HANDLING_JOBS, ids=lambda job: job.__name__)
def test_splitting_skewed_groups_preserves_results(spark, odd_dir, tiny_tasks, job):
    assert_matches_sql(job(spark, odd_dir), odd_dir, SQL_BY_JOB[job])
