"""Batch jobs: from stored readings to written result tables.

Each job takes the table location, an output location and optionally a list
of fleets. It writes the shared inputs first (current train rows, and the
RUL-labelled rows) and reads them back, so every result reuses them instead
of recomputing them, and a lost executor only repeats the step it was in.
Reruns overwrite their outputs.

Run from the command line::

    python -m runlife.plans.jobs degradation --tables /data/tables --output /data/eda
"""

from __future__ import annotations

import argparse
import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlife.functions.columns import to_long
from runlife.layout import CYCLE, FLEET, LAYOUT, PANEL_FEATURES, SENSORS, SETTINGS, SPLIT, TEST, TRAIN, UNIT
from runlife.operators import (
    alarms,
    correlation,
    current,
    distributions,
    fault_modes,
    lifecycle,
    outliers,
    profile,
    refresh,
    regimes,
    regression,
    signals,
    stages,
    traces,
    units,
    wear,
)
from runlife.session import build_session, shared_dir
from runlife.sources import landed
from runlife.sources.text_files import read_landed_text
from runlife.sources.tables import (
    read_cycle_corrections,
    read_engine_cycles,
    read_fleets,
    read_landed_lines,
    read_rul_labels,
)


def _save(df: DataFrame, output: str, name: str) -> str:
    path = os.path.join(output, name)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return path


def _saved(spark: SparkSession, df: DataFrame, output: str, name: str) -> DataFrame:
    """Write a table and continue from the written copy (cuts the lineage)."""
    return spark.read.parquet(_save(df, output, name))


def _fleet_filter(df: DataFrame, fleets: Sequence[str] | None) -> DataFrame:
    return df if not fleets else df.where(F.col(FLEET).isin(list(fleets)))


def current_train(spark: SparkSession, tables: str, fleets: Sequence[str] | None) -> DataFrame:
    # A reading may have been re-sent under another fleet, so the current row is chosen first.
    rows = current.current_rows(read_engine_cycles(spark, tables))
    return _fleet_filter(rows, fleets).where(F.col(SPLIT) == TRAIN)


def degradation_eda(
    spark: SparkSession, tables: str, output: str, fleets: Sequence[str] | None = None
) -> DataFrame:
    """Correlation, lifetime, RUL and outlier study; returns the per-sensor summary."""
    rows = _saved(spark, current_train(spark, tables, fleets), output, "current_train_rows")
    rul = _saved(spark, lifecycle.train_rul(rows), output, "train_rul")

    # The other correlation tables of the readings are parts of this one.
    matrix = _saved(spark, correlation.corr_matrix(rows, LAYOUT), output, "corr_matrix")
    _save(correlation.matrix_row(matrix, CYCLE, LAYOUT), output, "corr_with_cycle")
    lifetimes = _saved(spark, lifecycle.unit_lifetimes(rows), output, "unit_lifetimes")
    _save(distributions.histogram(lifetimes, [FLEET], "lifetime", 15), output, "lifetime_histogram")
    _save(distributions.kde_curve(lifetimes, [FLEET], "lifetime", 15), output, "lifetime_density")
    _save(units.unit_sensor_means(rows), output, "unit_sensor_means")
    corr_rul = _saved(spark, correlation.corr_with_rul(rul), output, "corr_with_rul")
    sensors = _saved(spark, correlation.matrix_block(matrix, SENSORS), output, "sensor_corr_matrix")
    pairs = _saved(spark, correlation.ranked_pairs(sensors), output, "corr_pairs")
    _save(correlation.high_positive_pairs(pairs), output, "high_positive_pairs")
    _save(correlation.high_abs_pairs(pairs), output, "high_abs_pairs")
    _save(distributions.histogram(rul, [FLEET], "rul", 30), output, "rul_histogram")
    _save(distributions.kde_curve(rul, [FLEET], "rul", 30), output, "rul_density")
    fences = _saved(spark, outliers.iqr_fences(outliers.sensor_quartiles(rows)), output, "iqr_fences")
    summary = _saved(spark, outliers.outlier_summary(rows, fences), output, "outlier_summary")
    counts = _saved(spark, outliers.outlier_counts(summary), output, "outlier_counts")
    pcts = _saved(spark, outliers.outlier_percentages(summary), output, "outlier_percentages")
    top = _saved(spark, outliers.top_outlier_sensor(counts), output, "top_outlier_sensor")
    # Drill-down: the top sensor's series for each fleet's longest-lived engine.
    chosen = traces.longest_engines(rows)
    long = to_long(rows.join(chosen, on=UNIT, how="left_semi"), [FLEET, UNIT, CYCLE], SENSORS)
    _save(long.join(top.select(FLEET, "feature"), on=[FLEET, "feature"], how="left_semi"), output, "top_outlier_trace")

    result = (
        corr_rul.select(FLEET, "feature", F.col("r").alias("r_rul"), F.col("rank").alias("rank_rul"))
        .join(counts.select(FLEET, "feature", "n_outliers"), on=[FLEET, "feature"], how="left")
        .join(pcts.select(FLEET, "feature", F.col("pct").alias("pct_outliers")), on=[FLEET, "feature"], how="left")
    )
    return _saved(spark, result, output, "summary")


def life_stage_study(
    spark: SparkSession, tables: str, output: str, fleets: Sequence[str] | None = None
) -> DataFrame:
    """Noise, smoothing, setting and life-stage study; returns the per-sensor summary.

    Lifetimes and stages are derived from whole engines before any cycle or
    stage filter.
    """
    rows = _saved(spark, current_train(spark, tables, fleets), output, "current_train_rows")
    staged = _saved(spark, lifecycle.with_life_stage(rows), output, "life_stage_rows")

    _save(traces.unit_sensor_panel(rows, traces.longest_engines(rows, per=())), output, "unit_sensor_panel")
    diffs = _saved(spark, signals.cycle_diffs(rows), output, "cycle_diffs")
    noise = _saved(spark, signals.sensor_noise(diffs), output, "sensor_noise")
    _save(signals.rolling_mean(rows), output, "rolling_mean")
    settings = to_long(rows, [FLEET], SETTINGS)
    _save(distributions.histogram(settings, [FLEET, "feature"], "value", 30), output, "setting_histograms")
    _save(distributions.kde_curve(settings, [FLEET, "feature"], "value", 30), output, "setting_density")
    _save(correlation.setting_sensor_corr(rows), output, "setting_sensor_corr")
    _save(staged.select(FLEET, UNIT, CYCLE, "lifetime", "life_progress", "life_stage", "stage_order"), output, "life_stages")
    _save(stages.stage_counts(staged), output, "stage_counts")
    means = _saved(spark, stages.stage_means(staged), output, "stage_means")
    _save(stages.stage_means_wide(means), output, "stage_means_wide")
    _save(stages.stage_means_scaled(means), output, "stage_means_scaled")
    _save(stages.stage_histograms(staged), output, "stage_histograms")
    early_late = _saved(spark, stages.early_late_means(staged), output, "early_late_means")
    change = _saved(spark, stages.relative_change(early_late), output, "relative_change")
    _save(traces.rul_aligned_traces(rows, traces.longest_engines(rows)), output, "rul_aligned_traces")
    _save(units.unit_sensor_stats(rows), output, "unit_sensor_stats")
    _save(units.initial_condition(rows), output, "initial_condition")

    result = (
        noise.select(FLEET, "feature", "noise_std")
        .join(early_late, on=[FLEET, "feature"], how="left")
        .join(change, on=[FLEET, "feature"], how="left")
        .select(FLEET, "feature", "noise_std", "early_mean", "late_mean", "relative_change", "rank")
    )
    return _saved(spark, result, output, "summary")


def _normalised(spark: SparkSession, tables: str, output: str, fleets: Sequence[str] | None) -> DataFrame:
    """Write the regimes and every reading standardised within its regime; returns the readings."""
    shared_dir(spark)  # reliable checkpoints need the shared folder
    rows = _saved(spark, _fleet_filter(current.current_rows(read_engine_cycles(spark, tables)), fleets), output, "current_rows")
    clusters = _saved(spark, regimes.operating_regimes(rows, read_fleets(spark, tables))[0], output, "operating_condition_clusters")
    return _saved(spark, regimes.normalised_sensors(rows, clusters), output, "regime_normalised_sensors")


def regime_degradation(
    spark: SparkSession, tables: str, output: str, fleets: Sequence[str] | None = None
) -> DataFrame:
    """Which sensors follow wear once the operating regimes are taken out; returns the per-sensor summary.

    Writes the regimes, every reading standardised within its regime, and each sensor's change point.
    """
    train = _normalised(spark, tables, output, fleets).where(F.col(SPLIT) == TRAIN)
    _save(wear.change_points(train, lifecycle.unit_lifetimes(train)), output, "sensor_change_points")
    staged = _saved(spark, lifecycle.with_life_stage(train), output, "life_stage_rows")
    return _saved(spark, wear.regime_degradation(staged), output, "summary")


def early_warning(spark: SparkSession, tables: str, output: str, fleets: Sequence[str] | None = None) -> DataFrame:
    """Write the wear alarms of failed and running engines; returns how many failures each sensor would have warned of."""
    readings = _normalised(spark, tables, output, fleets)
    lifetimes = _saved(spark, lifecycle.unit_lifetimes(readings.where(F.col(SPLIT) == TRAIN)), output, "unit_lifetimes")
    healthy = _saved(spark, alarms.healthy_rows(readings, lifetimes), output, "healthy_rows")
    fences = _saved(spark, alarms.healthy_fences(healthy), output, "healthy_fences")
    found = _saved(spark, alarms.wear_alarms(readings, fences), output, "wear_alarms")
    return _saved(spark, alarms.early_warnings(found, alarms.last_rows(readings)), output, "summary")


def fault_mode_table(spark: SparkSession, tables: str, output: str, fleets: Sequence[str] | None = None) -> DataFrame:
    """Write and return the fault mode and wear of every engine run to failure."""
    train = _normalised(spark, tables, output, fleets).where(F.col(SPLIT) == TRAIN)
    lifetimes = _saved(spark, lifecycle.unit_lifetimes(train), output, "unit_lifetimes")
    moved = fault_modes.unit_wear(lifecycle.with_life_stage(train, lifetimes), lifetimes=lifetimes)
    return _saved(spark, fault_modes.fault_modes(moved, read_fleets(spark, tables)), output, "fault_mode_clusters")


def fault_mode_study(spark: SparkSession, tables: str, output: str, fleets: Sequence[str] | None = None) -> DataFrame:
    """Write every failed engine's fault mode; returns how each mode moves each sensor and how long its engines last."""
    modes = fault_mode_table(spark, tables, output, fleets)
    lifetimes = spark.read.parquet(os.path.join(output, "unit_lifetimes"))
    return _saved(spark, fault_modes.mode_summary(modes, lifetimes), output, "summary")


def rul_transfer(spark: SparkSession, tables: str, output: str, fleets: Sequence[str] | None = None) -> DataFrame:
    """Fit a RUL model on each fleet's failures and try it on every fleet; returns the error of each pair of fleets.

    Sensors are standardised within their regime, so that fleets compare. Writes the models and every prediction.
    """
    readings = regression.bounded(_normalised(spark, tables, output, fleets), SENSORS)
    train = readings.where(F.col(SPLIT) == TRAIN)
    lifetimes = _saved(spark, lifecycle.unit_lifetimes(train), output, "unit_lifetimes")
    inputs = [CYCLE, *SENSORS]
    typical = regression.typical_lifetimes(lifetimes).withColumnRenamed("lifetime", "longest")
    models = _saved(spark, regression.fit(train, typical, inputs, longest=typical), output, "rul_models")
    test_last = regression.last_cycle_rows(readings.where(F.col(SPLIT) == TEST), read_rul_labels(spark, tables))
    predictions = _saved(spark, regression.transfer_predictions(test_last, models, inputs), output, "rul_predictions")
    return _saved(spark, regression.transfer_errors(predictions, lifetimes), output, "summary")


LIFE_TABLES = {
    "unit_lifetimes": lifecycle.unit_lifetimes,
    "train_rul": lifecycle.train_rul,
    "life_stages": lifecycle.life_stages,
}


def store_life_tables(spark: SparkSession, tables: str, output: str) -> None:
    """Write lifetimes, remaining useful life and life stages of train engines, ready to be refreshed."""
    rows = _saved(spark, current_train(spark, tables, None), output, "current_train_rows")
    for name, derive in LIFE_TABLES.items():
        refresh.store_engines(derive(rows), os.path.join(output, name))


def refresh_life_tables(spark: SparkSession, tables: str, corrections: str, output: str) -> DataFrame:
    """Bring the tables of ``store_life_tables`` up to date with the corrections; returns the engines that changed.

    Only engines named in a correction are read beyond the scan, and only changed ones are replaced.
    Applying the same corrections again gives the same tables.
    """
    changes = read_cycle_corrections(spark, corrections)
    named = read_engine_cycles(spark, tables).join(changes.select(UNIT).distinct(), UNIT, "left_semi")
    before = _saved(spark, current.current_rows(named), output, "corrected_engines_before")
    after = _saved(spark, current.merge_corrections(before, changes), output, "corrected_engines_after")
    train = F.col(SPLIT) == TRAIN
    changed = _saved(spark, refresh.changed_engines(before.where(train), after.where(train)), output, "changed_engines")
    rows = after.where(train).join(changed.select(UNIT), UNIT, "left_semi")
    for name, derive in LIFE_TABLES.items():
        refresh.replace_engines(spark, os.path.join(output, name), changed, derive(rows), os.path.join(output, f"{name}_refreshed"))
    return changed


def data_quality(
    spark: SparkSession,
    tables: str,
    output: str,
    unit_ids: Sequence[int] | None = None,
    fleets: Sequence[str] | None = None,
) -> DataFrame:
    """Profile of train and test telemetry, duplicates, cycle counts and traces."""
    raw = read_engine_cycles(spark, tables)
    rows = _fleet_filter(current.current_rows(raw), fleets)
    train = rows.where(F.col(SPLIT) == TRAIN)
    _save(_fleet_filter(current.duplicate_rows(raw), fleets), output, "duplicate_rows")
    counts = _saved(spark, lifecycle.cycle_counts(train), output, "cycle_counts")
    _save(lifecycle.cycle_count_summary(counts), output, "cycle_count_summary")
    chosen = traces.longest_engines(train) if unit_ids is None else list(unit_ids)
    _save(traces.multi_unit_traces(rows, chosen), output, "multi_unit_traces")
    return _saved(spark, _fleet_filter(profile.data_quality_profile(raw), fleets), output, "profile")


def ingest_files(
    spark: SparkSession, tables: str, output: str, text_files: str | None = None
) -> DataFrame:
    """Landed text files to typed telemetry, label and quarantine tables.

    Lines come from the ``landed_lines`` table, or straight from text files
    under ``text_files`` (named relative to that folder).
    """
    if text_files:
        lines = read_landed_text(spark, text_files, base=text_files)
    else:
        lines = read_landed_lines(spark, tables)
    classified = landed.classify_lines(landed.latest_landing(lines))
    classified = _saved(spark, classified, output, "_classified")
    _save(landed.quarantine(classified), output, "quarantine")
    _save(landed.typed_labels(classified), output, "rul_labels")
    return _saved(spark, landed.typed_telemetry(classified), output, "telemetry")


def text_folder_rul(spark: SparkSession, text_files: str, output: str) -> DataFrame:
    """Train, test and label text files of a folder as one typed table with every reading's remaining life.

    The typed readings, the labels and the quarantined lines are written beside it.
    """
    telemetry = ingest_files(spark, "", output, text_files)
    labels = spark.read.parquet(os.path.join(output, "rul_labels"))
    return _saved(spark, lifecycle.file_rul(telemetry, labels), output, "telemetry_rul")


def merge_corrections(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Current readings with the change log applied, written as a table."""
    cur = current.current_rows(read_engine_cycles(spark, tables))
    return _saved(spark, current.merge_corrections(cur, read_cycle_corrections(spark, tables)), output, "merged")


def current_table(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """The current reading per engine and cycle, written as the base table."""
    return _saved(spark, current.current_rows(read_engine_cycles(spark, tables)), output, "current_engine_cycles")


def train_rul_table(spark: SparkSession, tables: str, output: str, fleets: Sequence[str] | None = None) -> DataFrame:
    """Train readings with their remaining useful life, written as a table."""
    rows = _saved(spark, current_train(spark, tables, fleets), output, "current_train_rows")
    return _saved(spark, lifecycle.train_rul(rows), output, "train_rul")


def regimes_job(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Operating regimes per fleet and the regime of every reading."""
    shared_dir(spark)  # reliable checkpoints need the shared folder
    rows = _saved(spark, current.current_rows(read_engine_cycles(spark, tables)), output, "current_engine_cycles")
    clusters, assignment = regimes.operating_regimes(rows, read_fleets(spark, tables))
    clusters = _saved(spark, clusters, output, "operating_condition_clusters")
    _save(assignment, output, "regime_assignment")
    return clusters


def rul_model_job(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Fit one RUL model per fleet; write the models, the predictions and the error per fleet."""
    rows = _saved(spark, current.current_rows(read_engine_cycles(spark, tables)), output, "current_engine_cycles")
    models = _saved(spark, regression.fit(rows.where(F.col(SPLIT) == TRAIN), read_fleets(spark, tables)), output, "rul_models")
    test_last = regression.last_cycle_rows(rows.where(F.col(SPLIT) == TEST), read_rul_labels(spark, tables))
    predictions = _saved(spark, regression.test_predictions(test_last, models), output, "rul_predictions")
    _save(regression.prediction_errors(predictions), output, "rul_errors")
    return predictions


def job_dir(spark: SparkSession, name: str, tables: str) -> str:
    """Output folder of a job run from a report: one per job and input location."""
    return shared_dir(spark, "runlife-jobs", name, hashlib.sha1(tables.encode()).hexdigest()[:12])


def degradation_eda_job(spark: SparkSession, tables: str) -> DataFrame:
    """The degradation study over every fleet, written under the shared folder."""
    return degradation_eda(spark, tables, job_dir(spark, "degradation_eda", tables))


def life_stage_job(spark: SparkSession, tables: str) -> DataFrame:
    """The life-stage study over every fleet, written under the shared folder."""
    return life_stage_study(spark, tables, job_dir(spark, "life_stage", tables))


def regime_degradation_job(spark: SparkSession, tables: str) -> DataFrame:
    """The degradation study without operating regimes over every fleet, written under the shared folder."""
    return regime_degradation(spark, tables, job_dir(spark, "regime_degradation", tables))


def early_warning_job(spark: SparkSession, tables: str) -> DataFrame:
    """The backtest of wear alarms over every fleet, written under the shared folder."""
    return early_warning(spark, tables, job_dir(spark, "early_warning", tables))


def fault_mode_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Every failed engine's fault mode, written under the shared folder."""
    return fault_mode_table(spark, tables, job_dir(spark, "fault_mode_clusters", tables))


def fault_mode_job(spark: SparkSession, tables: str) -> DataFrame:
    """The study of fault modes over every fleet, written under the shared folder."""
    return fault_mode_study(spark, tables, job_dir(spark, "fault_modes", tables))


def rul_transfer_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every fleet's RUL model tried on every fleet, written under the shared folder."""
    return rul_transfer(spark, tables, job_dir(spark, "rul_transfer", tables))


def correction_refresh_job(spark: SparkSession, tables: str) -> DataFrame:
    """Life tables stored from the current readings, then brought up to date with the corrections beside them."""
    output = job_dir(spark, "correction_refresh", tables)
    store_life_tables(spark, tables, output)
    return refresh_life_tables(spark, tables, tables, output)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="runlife.plans.jobs", description=__doc__.split("\n")[0])
    parser.add_argument(
        "job",
        choices=["current", "train-rul", "degradation", "life-stage", "regime-degradation", "profile", "ingest", "text-rul", "merge", "regimes", "rul-model",
                 "early-warning", "fault-modes", "rul-transfer", "life-tables", "refresh"],
    )
    parser.add_argument("--tables", default="", help="folder holding <table>.parquet")
    parser.add_argument("--output", required=True, help="folder for the result tables")
    parser.add_argument("--fleets", default="", help="comma-separated fleet codes (default: all)")
    parser.add_argument("--units", default="", help="comma-separated engine ids for traces")
    parser.add_argument("--text-files", default=None, help="ingest, text-rul: folder of landed .txt files")
    parser.add_argument("--corrections", default=None, help="refresh: folder holding cycle_corrections.parquet (default: that of --tables)")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(f"runlife-{args.job}", args.master)
    fleets = [f for f in args.fleets.split(",") if f] or None
    if args.job == "degradation":
        degradation_eda(spark, args.tables, args.output, fleets)
    elif args.job == "life-stage":
        life_stage_study(spark, args.tables, args.output, fleets)
    elif args.job == "regime-degradation":
        regime_degradation(spark, args.tables, args.output, fleets)
    elif args.job == "early-warning":
        early_warning(spark, args.tables, args.output, fleets)
    elif args.job == "fault-modes":
        fault_mode_study(spark, args.tables, args.output, fleets)
    elif args.job == "rul-transfer":
        rul_transfer(spark, args.tables, args.output, fleets)
    elif args.job == "life-tables":
        store_life_tables(spark, args.tables, args.output)
    elif args.job == "refresh":
        refresh_life_tables(spark, args.tables, args.corrections or args.tables, args.output)
    elif args.job == "profile":
        unit_ids = [int(u) for u in args.units.split(",") if u] or None
        data_quality(spark, args.tables, args.output, unit_ids, fleets)
    elif args.job == "ingest":
        ingest_files(spark, args.tables, args.output, args.text_files)
    elif args.job == "text-rul":
        text_folder_rul(spark, args.text_files, args.output)
    elif args.job == "merge":
        merge_corrections(spark, args.tables, args.output)
    elif args.job == "current":
        current_table(spark, args.tables, args.output)
    elif args.job == "train-rul":
        train_rul_table(spark, args.tables, args.output, fleets)
    elif args.job == "regimes":
        regimes_job(spark, args.tables, args.output)
    elif args.job == "rul-model":
        rul_model_job(spark, args.tables, args.output)


if __name__ == "__main__":
    main()
