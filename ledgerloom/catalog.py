"""Registry of jobs, keyed by name, that require only a SparkSession and the source root directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics import (
    addresses,
    blocks,
    calls,
    contracts,
    fees,
    patterns,
    traffic,
)
from ledgerloom.graph import communities, components, funds, lineage, pagerank
from ledgerloom.models import base_fee, failure, gas, senders
from ledgerloom.plans import (
    catchup,
    code_history,
    editions,
    gap_repair,
    gated_load,
    incremental,
    maintenance,
    preview,
    quarantine,
    reload,
    reorg,
    star_schema,
    top_up,
    upsert,
)
from ledgerloom.quality import completeness, drift, gates, profiles, reconciliation
from ledgerloom.sketches import estimates, near_duplicates
from ledgerloom.streaming import chain, latest, loads, metrics

_JOBS = (
    gated_load.blocks_etl,
    gated_load.transactions_etl,
    gated_load.contracts_etl,
    gated_load.ledger_backfill_run,
    catchup.ledger_daily_catchup,
    preview.blocks_enriched,
    preview.transactions_clean,
    preview.contracts_clean,
    quarantine.blocks_quarantine_load,
    quarantine.transactions_quarantine_load,
    quarantine.transactions_quarantine_release,
    quarantine.text_blocks_load,
    quarantine.text_transactions_load,
    reload.transactions_reload_days,
    reload.transactions_load_audit,
    incremental.transactions_incremental_load,
    upsert.transactions_upsert,
    reorg.blocks_reorg_merge,
    gap_repair.blocks_gap_repair,
    code_history.contracts_version_history,
    top_up.ledger_connector_catchup,
    maintenance.blocks_maintenance_run,
    editions.ledger_confirmed_publish,
    star_schema.ledger_star_schema_load,
    gates.schema_gate_report,
    gates.rule_violation_counts,
    gates.cast_failure_report,
    profiles.duplicate_report,
    profiles.transactions_column_profile,
    profiles.hex_format_audit,
    drift.transactions_drift_daily,
    completeness.day_completeness,
    completeness.block_number_gaps,
    reconciliation.block_totals_reconciliation,
    reconciliation.orphan_transactions,
    reconciliation.contract_creation_reconciliation,
    completeness.sender_nonce_audit,
    reconciliation.gas_price_audit,
    reconciliation.export_reconciliation,
    completeness.arrival_lag_daily,
    fees.transaction_fee_facts,
    traffic.daily_chain_summary,
    blocks.hourly_base_fee_candles,
    blocks.fee_percent_moving_average,
    blocks.block_interval_daily,
    fees.miner_revenue_daily,
    traffic.transaction_type_cube,
    fees.block_tip_percentiles,
    traffic.top_gas_recipients_daily,
    addresses.address_activity_summary,
    addresses.address_cumulative_flows,
    addresses.sender_retention_cohorts,
    addresses.sender_sessions,
    patterns.round_trip_transfers,
    patterns.sandwich_candidates,
    contracts.contract_usage_summary,
    contracts.bytecode_clone_families,
    contracts.bytecode_opcode_counts,
    contracts.contract_code_references,
    calls.contract_call_code_versions,
    loads.stream_blocks_load,
    loads.stream_transactions_load,
    latest.stream_contracts_upsert,
    metrics.stream_rule_monitor,
    metrics.stream_gas_price_windows,
    chain.stream_block_completeness,
    latest.stream_sender_state,
    chain.stream_reorg_alerts,
    metrics.stream_contract_calls,
    lineage.main_chain_resolution,
    components.address_components,
    pagerank.address_pagerank,
    funds.miner_fund_trace,
    lineage.first_funder_roots,
    funds.value_taint_shares,
    communities.address_communities,
    estimates.approx_active_senders,
    estimates.approx_gas_price_quantiles,
    estimates.approx_heavy_recipients,
    near_duplicates.bytecode_near_duplicates,
    failure.transaction_failure_model,
    gas.gas_used_model,
    base_fee.base_fee_forecast,
    senders.sender_segments,
    senders.transaction_anomaly_scores,
)

CATALOG: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    job.__name__: job for job in _JOBS
}
