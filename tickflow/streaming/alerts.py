"""Alerts that are raised and cleared as a gauge crosses its critical (red) threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.config import RED_PARTITION_LAG
from tickflow.operators.samples import LAG, gauge_series, readings, filter_valid_samples
from tickflow.schemas import BOOLEAN, DOUBLE, TEXT, TIME, TableSpec, build_schema
from tickflow.sources.tables import ParquetTable
from tickflow.streaming.runtime import BatchStateTable, StreamRun

LAG_ALERTS = TableSpec(
    "lag_alerts",
    build_schema(
        series=TEXT, ts=TIME, action=TEXT, value=DOUBLE, raised_at=TIME, peak_lag=DOUBLE
    ),
    ("series", "ts"),
    partition_column="alert_date",
    time_column="ts",
)

RED_PERIODS = TableSpec(
    "red_periods",
    build_schema(
        series=TEXT,
        raised_at=TIME,
        raised_value=DOUBLE,
        peak_lag=DOUBLE,
        cleared_at=TIME,
        cleared_value=DOUBLE,
        was_open=BOOLEAN,
    ),
)


def red_periods(previous_periods: DataFrame, lag: DataFrame, red: float) -> DataFrame:
    """Compute `RED_PERIODS` from new lag readings, extending previous periods that are still open.

    Each open period is carried forward as a single reading with its start time and peak lag.
    """
    open_periods = previous_periods.filter(F.col("cleared_at").isNull()).select(
        "series",
        F.col("raised_at").alias("ts"),
        F.col("peak_lag").alias("value"),
        F.lit(True).alias("was_open"),
    )
    all_readings = open_periods.unionByName(lag.withColumn("was_open", F.lit(False)))
    flagged = all_readings.withColumns(
        {"is_red": F.col("value") >= red, "peak_lag": F.col("value")}
    )
    periods = gauge_series().runs(
        flagged, "is_red", {"peak_lag": F.max, "was_open": F.max}, details=["value"]
    )
    return periods.filter("is_red").select(
        "series",
        F.col("first.ts").alias("raised_at"),
        F.col("first.value").alias("raised_value"),
        "peak_lag",
        F.col("next.ts").alias("cleared_at"),
        F.col("next.value").alias("cleared_value"),
        "was_open",
    )


def build_alert_transitions(periods: DataFrame) -> DataFrame:
    """Build `LAG_ALERTS` rows: "raised" for each new period and "cleared" for each closed one."""
    raised = periods.filter(~F.col("was_open")).select(
        "series",
        "raised_at",
        F.lit("raised"),
        "raised_value",
        "raised_at",
        "raised_value",
    )
    cleared = periods.filter(F.col("cleared_at").isNotNull()).select(
        "series",
        "cleared_at",
        F.lit("cleared"),
        "cleared_value",
        "raised_at",
        "peak_lag",
    )
    return raised.toDF(*LAG_ALERTS.columns).union(cleared)


def start_lag_alerts(
    samples: DataFrame,
    alerts: ParquetTable,
    run: StreamRun,
    red: float = RED_PARTITION_LAG,
) -> StreamingQuery:
    """Append one alert per crossing of the `red` threshold. Samples must arrive in time order."""
    state = BatchStateTable(samples.sparkSession, run, RED_PERIODS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        periods = red_periods(state.left_for(batch_id), readings(batch, LAG), red)
        alerts.insert_new(
            build_alert_transitions(state.save(periods, batch_id)), order=None
        )

    alerts.create()
    return run.start(filter_valid_samples(samples, LAG), process_batch)
