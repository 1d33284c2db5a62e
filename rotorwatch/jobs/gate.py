"""Full load with a write-audit-publish quality gate that publishes or quarantines each date."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide, when

from rotorwatch.functions.measures import exceeds_rated_power
from rotorwatch.jobs.batch import write_tables
from rotorwatch.jobs.tables import ANOMALIES, CLEANED, SUMMARY, MAINTENANCE_TABLES
from rotorwatch.operators.ranges import reduce_in_ranges
from rotorwatch.operators.readings import DATED_KEY, parse_keyed_rows, with_event_date
from rotorwatch.operators.register import with_rating
from rotorwatch.quality.coverage import compute_completeness
from rotorwatch.sources.sinks import as_they_lie
from rotorwatch.sources.store import Table, TableStore, collect_distinct_dates
from rotorwatch.workspace import create_scratch_folder, scratch_scope

AUDIT = Table(
    "date_audit",
    "event_date date, missing_share double, duplicate_share double, impossible_share double, "
    "verdict string",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Maximum error rates (inclusive) at which a date is still published."""

    missing_hours: float = 0.2
    duplicate_rows: float = 0.1
    impossible_power: float = 0.05

    def verdict(self) -> Column:
        """Return the first check that the :func:`audit_dates` metrics fail, or ``published``."""
        return (
            when(F.round("missing_share", 9) > self.missing_hours, "missing_data")
            .when(F.round("duplicate_share", 9) > self.duplicate_rows, "duplicate_keys")
            .when(
                F.round("impossible_share", 9) > self.impossible_power,
                "impossible_power",
            )
            .otherwise("published")
        )


def get_quarantine_table(table: Table) -> Table:
    """Return the quarantine table for rows of ``table`` whose date failed the audit."""
    return table._replace(name=f"held_{table.name}")


def _count_copies_per_reading(raw: DataFrame) -> DataFrame:
    def sum_copies(df: DataFrame) -> DataFrame:
        return df.groupBy(*DATED_KEY).agg(F.sum("copies").alias("copies"))

    copies_df = with_event_date(parse_keyed_rows(raw)).select(
        *DATED_KEY, lit(1).alias("copies")
    )
    return reduce_in_ranges(copies_df, DATED_KEY, sum_copies)


def audit_dates(
    raw: DataFrame, cleaned: DataFrame, turbines: DataFrame, models: DataFrame
) -> DataFrame:
    """Compute missing-hour, duplicate and impossible-power rates per date with cleaned readings."""
    power = col("power_output_mw")
    impossible_share = try_divide(
        F.sum(when(exceeds_rated_power(), power)), F.sum(power)
    )

    def aggregate_by_date(df: DataFrame, name: str, agg_expr: Column) -> DataFrame:
        return df.groupBy("event_date").agg(agg_expr.alias(name))

    missing_df = aggregate_by_date(
        compute_completeness(cleaned, turbines),
        "missing_share",
        1 - avg("completeness"),
    )
    duplicate_share = 1 - count("*") / F.sum("copies")
    return (
        aggregate_by_date(
            with_rating(cleaned, turbines, models, "left"),
            "impossible_share",
            impossible_share,
        )
        .join(
            aggregate_by_date(
                _count_copies_per_reading(raw), "duplicate_share", duplicate_share
            ),
            "event_date",
        )
        .join(missing_df, "event_date", "left")
        .fillna({"missing_share": 1.0, "impossible_share": 0.0})
    )


@scratch_scope()
def publish_passing_dates(
    store: TableStore,
    raw: DataFrame,
    turbines: DataFrame,
    models: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
) -> None:
    """Overwrite the output tables with passing dates and their quarantine tables with the rest."""
    staged_tables = write_tables(raw, create_scratch_folder(store.spark))
    metrics_df = audit_dates(raw, staged_tables.cleaned, turbines, models)
    audit_df = store.overwrite(
        AUDIT, metrics_df.withColumn("verdict", limits.verdict())
    )
    passing_dates = collect_distinct_dates(
        audit_df.filter(col("verdict") == "published"), "event_date"
    )
    store.clear(*MAINTENANCE_TABLES)
    for table, df in zip((CLEANED, SUMMARY, ANOMALIES), staged_tables):
        target_table = table._replace(schema=df.schema.toDDL())
        passes_audit = col(table.partition_column).isin(passing_dates)
        store.overwrite(
            get_quarantine_table(target_table), df.filter(~passes_audit), as_they_lie
        )
        store.overwrite(target_table, df.filter(passes_audit), as_they_lie)


def build_quality_gate_report(store: TableStore) -> DataFrame:
    """Return the audit with per-date published reading, anomaly and quarantined reading counts."""
    dates_by_metric = {
        "published_readings": store.read(CLEANED).select("event_date"),
        "published_flags": store.read(ANOMALIES)
        .filter("is_anomaly")
        .select("period_date"),
        "held_readings": store.read(get_quarantine_table(CLEANED)).select("event_date"),
    }
    report_df = store.read(AUDIT)
    for metric, dates_df in dates_by_metric.items():
        counts_df = (
            dates_df.groupBy(dates_df.columns).count().toDF("event_date", metric)
        )
        report_df = report_df.join(counts_df, "event_date", "left")
    return report_df.fillna(0, list(dates_by_metric))
