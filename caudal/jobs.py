"""Job registry, grouped by category. Each job takes a SparkSession and a data directory and returns a DataFrame."""

from caudal.plans.aml.alerts import aml_alerts
from caudal.plans.aml.behaviour import aml_behaviour_clusters
from caudal.plans.aml.cases import aml_alert_briefs, aml_cases
from caudal.plans.aml.network import aml_linked_groups
from caudal.plans.aml.pass_through import aml_pass_through
from caudal.plans.aml.peers import aml_peer_outliers
from caudal.plans.defects.drill import bank_defect_drill
from caudal.plans.defects.planting import (
    plant_branch_defects,
    plant_customer_defects,
    plant_kpi_defects,
    plant_loan_defects,
    plant_transaction_defects,
)
from caudal.plans.defects.recall import defect_detection_recall
from caudal.plans.governance.access import row_filtering, secure_loan_extracts
from caudal.plans.governance.masking import column_masking
from caudal.plans.governance.review import access_review, reidentification_risk
from caudal.plans.loanbook.history import loan_history
from caudal.plans.loanbook.month_ends import (
    delinquency_projection,
    month_end_vintages,
    roll_rates,
)
from caudal.plans.loanbook.runoff import loan_runoff_ladder
from caudal.plans.loanbook.schedule import loan_balances
from caudal.plans.loanbook.upsert import loan_book_upsert
from caudal.plans.medallion.bronze import bronze_ingest_csv, bronze_ingest_json
from caudal.plans.medallion.gold import gold_daily_kpis
from caudal.plans.medallion.late_refresh import gold_late_refresh
from caudal.plans.medallion.nightly import nightly_medallion_run
from caudal.plans.medallion.parquet_bronze import bronze_ingest_parquet
from caudal.plans.medallion.publish import publish_gold_tables, table_row_counts
from caudal.plans.medallion.regulatory import silver_to_gold_report
from caudal.plans.medallion.silver import (
    silver_branches,
    silver_customers,
    silver_kpis,
    silver_loans,
    silver_transactions,
)
from caudal.plans.medallion.warehouse import landing_to_warehouse
from caudal.plans.quality.anomalies import (
    check_double_charges,
    check_oversized_amounts,
    load_anomalies,
)
from caudal.plans.quality.audit import quality_audit_trail, sample_exact
from caudal.plans.quality.checks import (
    check_bucket,
    check_completeness,
    check_cross_field,
    check_dates,
    check_domain,
    check_range,
    check_references,
    check_sentinel,
    check_uniqueness,
)
from caudal.plans.quality.profile import column_profile
from caudal.plans.quality.scorecard import quality_scorecard
from caudal.plans.reconciliation.breaks import nightly_break_register
from caudal.plans.reconciliation.ledgers import (
    reconcile_control_totals,
    reconcile_ledgers,
)
from caudal.plans.reconciliation.unreferenced import reconcile_unreferenced
from caudal.plans.reporting.branches import (
    branch_daily_activity,
    branch_monthly_ranking,
)
from caudal.plans.reporting.context import transactions_asof_kpis
from caudal.plans.reporting.countries import (
    country_footprint,
    kpi_monthly_dashboard,
    portfolio_yoy_growth,
    trend_seasonality,
)
from caudal.plans.reporting.customers import customer_overview, first_distinct_keys
from caudal.plans.reporting.estimates import (
    approx_active_customers,
    approx_amount_quantiles,
)
from caudal.plans.reporting.forecast import portfolio_forecast
from caudal.plans.reporting.retention import approx_customer_retention
from caudal.plans.reporting.transactions import dense_numbering, first_match_join
from caudal.plans.risk.concentration import top_exposures
from caudal.plans.risk.contagion import cross_default_periods
from caudal.plans.risk.cover import loan_payment_cover
from caudal.plans.risk.measures import publish_risk_measures
from caudal.plans.risk.metrics import (
    borrower_risk_cube,
    delinquency_aging,
    portfolio_risk_metrics,
)
from caudal.plans.risk.stacking import concurrent_loans
from caudal.plans.scoring.batch import credit_batch_score
from caudal.plans.scoring.features import credit_features
from caudal.plans.scoring.grouped import grouped_default_model, grouped_model_fit
from caudal.plans.scoring.losses import expected_credit_loss, score_calibration
from caudal.plans.scoring.monitoring import score_discrimination, score_drift
from caudal.plans.scoring.segments import segment_models_run
from caudal.plans.scoring.serving import credit_model_serving
from caudal.plans.scoring.training import credit_model_selection, credit_model_train
from caudal.plans.synthesis.dataset import build_bank_dataset
from caudal.plans.synthesis.dimensions import generate_branches, generate_customers
from caudal.plans.synthesis.kpis import generate_daily_kpis
from caudal.plans.synthesis.loans import (
    assign_foreign_key,
    generate_loan_delinquency,
    generate_loans,
)
from caudal.plans.synthesis.spine import expand_entities
from caudal.plans.synthesis.transactions import generate_transactions
from caudal.plans.training.catalogue_files import track_files_ingest
from caudal.plans.training.progress import completion_progress, track_step_funnel
from caudal.plans.training.tracks import track_catalog, track_lookup
from caudal.streaming.daily_totals import stream_daily_totals
from caudal.streaming.dormancy import stream_dormant_accounts
from caudal.streaming.ingest import stream_file_ingest
from caudal.streaming.ledger import stream_dedup_ledger
from caudal.streaming.loan_state import stream_loan_state
from caudal.streaming.quality_gate import stream_quality_gate
from caudal.streaming.reconciliation import stream_reconciliation
from caudal.streaming.sessions import stream_study_sessions
from caudal.streaming.structuring import stream_aml_structuring

JOBS_BY_CATEGORY = {
    "Synthetic data": [
        build_bank_dataset,
        generate_customers,
        generate_branches,
        generate_daily_kpis,
        generate_loans,
        generate_loan_delinquency,
        assign_foreign_key,
        expand_entities,
        generate_transactions,
    ],
    "Planted defects": [
        plant_customer_defects,
        plant_branch_defects,
        plant_transaction_defects,
        plant_loan_defects,
        plant_kpi_defects,
        defect_detection_recall,
        bank_defect_drill,
    ],
    "Data quality": [
        check_double_charges,
        check_oversized_amounts,
        load_anomalies,
        quality_audit_trail,
        sample_exact,
        check_completeness,
        check_uniqueness,
        check_range,
        check_domain,
        check_dates,
        check_references,
        check_cross_field,
        check_bucket,
        check_sentinel,
        column_profile,
        quality_scorecard,
    ],
    "Bronze, silver and gold": [
        bronze_ingest_csv,
        bronze_ingest_json,
        bronze_ingest_parquet,
        gold_daily_kpis,
        gold_late_refresh,
        nightly_medallion_run,
        landing_to_warehouse,
        publish_gold_tables,
        table_row_counts,
        silver_customers,
        silver_branches,
        silver_transactions,
        silver_loans,
        silver_kpis,
        silver_to_gold_report,
    ],
    "Loan book": [
        loan_history,
        month_end_vintages,
        roll_rates,
        delinquency_projection,
        loan_balances,
        loan_runoff_ladder,
        loan_book_upsert,
    ],
    "Reconciliation": [
        reconcile_ledgers,
        reconcile_control_totals,
        reconcile_unreferenced,
        nightly_break_register,
    ],
    "Credit risk": [
        top_exposures,
        portfolio_risk_metrics,
        borrower_risk_cube,
        delinquency_aging,
        publish_risk_measures,
        concurrent_loans,
        loan_payment_cover,
        cross_default_periods,
    ],
    "Reporting": [
        branch_monthly_ranking,
        branch_daily_activity,
        country_footprint,
        portfolio_yoy_growth,
        kpi_monthly_dashboard,
        trend_seasonality,
        customer_overview,
        first_distinct_keys,
        approx_active_customers,
        approx_amount_quantiles,
        approx_customer_retention,
        portfolio_forecast,
        first_match_join,
        transactions_asof_kpis,
        dense_numbering,
    ],
    "Credit scoring": [
        credit_batch_score,
        credit_features,
        grouped_model_fit,
        grouped_default_model,
        segment_models_run,
        expected_credit_loss,
        score_calibration,
        score_discrimination,
        score_drift,
        credit_model_train,
        credit_model_selection,
        credit_model_serving,
    ],
    "Money laundering": [
        aml_alerts,
        aml_behaviour_clusters,
        aml_alert_briefs,
        aml_cases,
        aml_linked_groups,
        aml_peer_outliers,
        aml_pass_through,
    ],
    "Access control": [
        row_filtering,
        secure_loan_extracts,
        column_masking,
        access_review,
        reidentification_risk,
    ],
    "Staff training": [
        completion_progress,
        track_step_funnel,
        track_catalog,
        track_lookup,
        track_files_ingest,
    ],
    "Streams": [
        stream_daily_totals,
        stream_file_ingest,
        stream_dedup_ledger,
        stream_loan_state,
        stream_quality_gate,
        stream_reconciliation,
        stream_aml_structuring,
        stream_study_sessions,
        stream_dormant_accounts,
    ],
}

JOBS_BY_NAME = {
    job.__name__: job
    for category_jobs in JOBS_BY_CATEGORY.values()
    for job in category_jobs
}
