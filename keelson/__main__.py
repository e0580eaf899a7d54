"""Command line: run one job over a table folder and write its result.

    python -m keelson <job> <table folder> <output folder> [--master local[8]]

The table folder holds one Parquet dataset per table (``<name>.parquet``). The
result is written as Parquet to the output folder; jobs that record runs, stage
changes, deployments or alerts append them under the session's workspace
(``spark.keelson.workspace``, by default inside ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from keelson.plans import drift, features, monitor, prepare, registry, review, scoring, serving, training
from keelson.sources import synth
from keelson.streaming import jobs as streams

JOBS = {
    "model_card": review.run_model_card,
    "label_delay": review.run_label_delay,
    "inference_run_latency": review.run_inference_run_latency,
    "release_impact": review.run_release_impact,
    "canary_traffic_history": review.run_canary_traffic_history,
    "production_quality": review.run_production_quality,
    "shadow_compare": review.run_shadow_compare,
    "log_inference_runs": review.run_log_inference_runs,
    "train_from_feature_store": training.run_train_from_feature_store,
    "drift_check": monitor.run_drift_check,
    "retrain_on_drift": monitor.run_retrain_on_drift,
    "train_then_monitor": monitor.run_train_then_monitor,
    "hourly_release_cycle": monitor.run_hourly_release_cycle,
    "baseline_cuts": drift.run_baseline_cuts,
    "bin_counts": drift.run_bin_counts,
    "psi_by_feature": drift.run_psi_by_feature,
    "ks_by_feature": drift.run_ks_by_feature,
    "wasserstein_by_feature": drift.run_wasserstein_by_feature,
    "daily_drift": drift.run_daily_drift,
    "simulated_drift_check": drift.run_simulated_drift_check,
    "shift_features": drift.run_shift_features,
    "drift_report": drift.run_drift_report,
    "column_profile": drift.run_column_profile,
    "frequent_values": drift.run_frequent_values,
    "approx_column_profile": drift.run_approx_column_profile,
    "request_counts": serving.run_request_counts,
    "latency_histogram": serving.run_latency_histogram,
    "request_rate": serving.run_request_rate,
    "latency_quantiles": serving.run_latency_quantiles,
    "error_rate": serving.run_error_rate,
    "traffic_split": serving.run_traffic_split,
    "log_lateness": serving.run_log_lateness,
    "approx_latency_quantiles": serving.run_approx_latency_quantiles,
    "assign_routes": serving.run_assign_routes,
    "counter_rate": serving.run_counter_rate,
    "scraped_latency_quantile": serving.run_scraped_latency_quantile,
    "gauge_latest": serving.run_gauge_latest,
    "promotion_gate": serving.run_promotion_gate,
    "rollback_gate": serving.run_rollback_gate,
    "stability_gate": serving.run_stability_gate,
    "dedupe_request_log": serving.run_dedupe_request_log,
    "current_stages": registry.run_current_stages,
    "stage_durations": registry.run_stage_durations,
    "stage_metrics": registry.run_stage_metrics,
    "next_version": registry.run_next_version,
    "recent_runs": registry.run_recent_runs,
    "compare_runs": registry.run_compare_runs,
    "release_policy_backtest": registry.run_release_policy_backtest,
    "release_history": registry.run_release_history,
    "model_overview": registry.run_model_overview,
    "alert_events": registry.run_alert_events,
    "release_rollout": registry.run_release_rollout,
    "promote_canary": registry.run_promote_canary,
    "rollback_to_previous": registry.run_rollback_to_previous,
    "validate_labelled_rows": prepare.run_validate_labelled_rows,
    "split_dataset": prepare.run_split_dataset,
    "fit_scaler": prepare.run_fit_scaler,
    "standardise_rows": prepare.run_standardise_rows,
    "ingest_and_preprocess": prepare.run_ingest_and_preprocess,
    "parse_request_bodies": scoring.run_parse_request_bodies,
    "score_rows": scoring.run_score_rows,
    "evaluate_versions": scoring.run_evaluate_versions,
    "score_logged_requests": scoring.run_score_logged_requests,
    "routed_score": scoring.run_routed_score,
    "prediction_drift": scoring.run_prediction_drift,
    "serving_skew": scoring.run_serving_skew,
    "latest_features": features.run_latest_features,
    "point_in_time_features": features.run_point_in_time_features,
    "train_classifier": training.run_train_classifier,
    "training_curves": training.run_training_curves,
    "train_and_register": training.run_train_and_register,
    "synthesize_labelled_table": synth.run_synthesize_labelled_table,
    "stream_request_ingest": streams.run_stream_request_ingest,
    "stream_request_counts": streams.run_stream_request_counts,
    "stream_gates": streams.run_stream_gates,
    "stream_score": streams.run_stream_score,
    "stream_drift": streams.run_stream_drift,
    "stream_rollout": streams.run_stream_rollout,
    "stream_latest_features": streams.run_stream_latest_features,
}


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="keelson", description="Run one job over a table folder.")
    ap.add_argument("job", choices=sorted(JOBS))
    ap.add_argument("tables")
    ap.add_argument("output")
    ap.add_argument("--master", default=None)
    args = ap.parse_args(argv)
    builder = SparkSession.builder.appName(f"keelson-{args.job}").config("spark.sql.session.timeZone", "UTC")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    JOBS[args.job](spark, args.tables).write.mode("overwrite").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
