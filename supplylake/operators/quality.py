"""Data quality and operations: orphan keys, rule reports, drift, lineage and run alerts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylake.functions.parse import clean_code, clean_code_sql, safe_ratio
from supplylake.operators.silver import (
    CLEANSED_INVENTORY_SQL,
    CLEANSED_PURCHASE_ORDERS_SQL,
    CONFORMED_SHIPMENTS_SQL,
    LATEST_INVENTORY_SQL,
)


def dq_orphan_keys(child: DataFrame, parent: DataFrame, keys: Sequence[str], child_keys: Sequence[str] | None = None) -> DataFrame:
    """Child rows per non-NULL key with no parent, as ``orphan_rows``.

    ``keys`` name the parent key columns; ``child_keys`` the child columns
    that must match them (default: the same).  Extra child columns in
    ``child_keys`` beyond the parent's key widen the reported group.
    """
    keys = list(keys)
    child_keys = list(child_keys or keys)
    match_cols = child_keys[-len(keys):]
    present = child
    for c in match_cols:
        present = present.where(F.col(c).isNotNull())
    parents = parent.select(*[F.col(p).alias(c) for p, c in zip(keys, match_cols)]).distinct()
    orphans = present.join(parents, match_cols, "left_anti")
    return orphans.groupBy(*child_keys).agg(F.count(F.lit(1)).cast("bigint").alias("orphan_rows"))


@dataclass(frozen=True)
class Rule:
    """A data-quality rule.

    kind is one of ``not_null`` (columns[0] is not NULL), ``range``
    (lower <= value <= upper), ``allowed`` (value in ``values``), ``check``
    (a SQL predicate over several columns) or ``unique`` (the columns form
    a key; surplus rows fail).  Only ``not_null`` fails a NULL.
    """

    name: str
    kind: str
    columns: tuple[str, ...] = ()
    lower: float | None = None
    upper: float | None = None
    values: tuple = ()
    predicate: str | None = None

    def failure(self) -> Column:
        col = F.col(self.columns[0]) if self.columns else None
        if self.kind == "not_null":
            return col.isNull()
        if self.kind == "range":
            return F.coalesce(~col.between(self.lower, self.upper), F.lit(False))
        if self.kind == "allowed":
            return F.coalesce(~col.isin(*self.values), F.lit(False))
        if self.kind == "check":
            return F.coalesce(~F.expr(self.predicate), F.lit(False))
        raise ValueError(f"rule {self.name} of kind {self.kind} has no row predicate")


def dq_rule_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: rows checked, rows failed and failure rate, in one pass.

    Rows are first combined per unique-rule key (row count and per-rule
    failure counts), which shuffles only one row per key and task; a final
    tiny aggregation adds them up, where surplus rows of a key are its count
    minus one.  At most one ``unique`` rule is evaluated per pass.
    """
    row_rules = [r for r in rules if r.kind != "unique"]
    unique = [r for r in rules if r.kind == "unique"]
    if len(unique) > 1:
        raise ValueError("one unique rule per report")
    key = [F.col(c) for c in unique[0].columns] if unique else [F.lit(0).alias("_k")]
    fails = [F.count_if(r.failure()).alias(f"f{i}") for i, r in enumerate(row_rules)]
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), *fails)
    totals = per_key.agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        *[F.sum(f"f{i}").alias(f"f{i}") for i in range(len(row_rules))],
    )
    entries = [F.struct(F.lit(r.name).alias("rule_name"), F.col(f"f{i}").alias("failed")) for i, r in enumerate(row_rules)]
    if unique:
        entries.append(F.struct(F.lit(unique[0].name).alias("rule_name"), (F.col("rows") - F.col("keys")).alias("failed")))
    report = totals.select(F.coalesce(F.col("rows"), F.lit(0)).alias("rows"), F.explode(F.array(*entries)).alias("e"))
    return report.select(
        F.col("e.rule_name").alias("rule_name"),
        F.col("rows").cast("bigint").alias("rows_checked"),
        F.coalesce(F.col("e.failed"), F.lit(0)).cast("bigint").alias("rows_failed"),
        safe_ratio(F.coalesce(F.col("e.failed"), F.lit(0)), F.col("rows")).alias("failure_rate"),
    )


def reject_report(cleansed: DataFrame, reasons: Sequence[str]) -> DataFrame:
    """The rule report of cleansed rows: one row per reason, also for those that reject none.

    A row with several reasons counts once under each.
    """
    rules = [Rule(r, "check", predicate=f"NOT array_contains(reject_reasons, '{r}')") for r in reasons]
    return dq_rule_report(cleansed, rules)


def dq_drift(
    df: DataFrame,
    period: str,
    metrics: dict[str, Column],
    lookback: int = 7,
    tolerance: float = 0.2,
) -> DataFrame:
    """Per period and metric: the value, its trailing baseline and a drift flag.

    ``metrics`` maps names to aggregate expressions.  The baseline is the
    mean of the metric's non-NULL values over the previous ``lookback``
    periods present; a value is flagged when it differs from the baseline by
    more than ``tolerance`` times the baseline's magnitude.  The data is
    reduced to one row per period before the window, so the window runs over
    a handful of rows per metric.
    """
    names = list(metrics)
    per_period = df.groupBy(period).agg(*[metrics[n].cast("double").alias(n) for n in names])
    long = per_period.select(
        period,
        F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value")) for n in names])).alias("m"),
    ).select(period, "m.metric", "m.value")
    trailing = Window.partitionBy("metric").orderBy(period).rowsBetween(-lookback, -1)
    with_base = long.withColumn("baseline", F.avg("value").over(trailing))
    flagged = F.coalesce(
        F.abs(F.col("value") - F.col("baseline")) > F.lit(tolerance) * F.abs(F.col("baseline")), F.lit(False)
    )
    return with_base.withColumn("is_flagged", flagged).select(period, "metric", "value", "baseline", "is_flagged")


def load_lineage(bronze: DataFrame, kept: DataFrame) -> DataFrame:
    """Per bronze ingest day: rows read, rows that survive in silver, and rows dropped."""
    read = bronze.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("rows_read"))
    survived = kept.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("rows_kept"))
    joined = read.join(survived, "ingest_date", "left")
    return joined.select(
        "ingest_date",
        F.col("rows_read").cast("bigint").alias("rows_read"),
        F.coalesce(F.col("rows_kept"), F.lit(0)).cast("bigint").alias("rows_kept"),
        (F.col("rows_read") - F.coalesce(F.col("rows_kept"), F.lit(0))).cast("bigint").alias("rows_dropped"),
    )


def _whole_seconds(micros: Column) -> Column:
    return ((micros - micros % 1000000) / 1000000).cast("bigint")


def pipeline_run_alerts(
    runs: DataFrame,
    max_duration_seconds: int = 900,
    max_gap_seconds: Column | int = 6 * 3600,
) -> DataFrame:
    """Alert rows from a run log: FAILED, SLOW (over max duration) and GAP (late start).

    A run starting more than the gap limit after the previous start of the
    same pipeline is a GAP; ``max_gap_seconds`` may be a Column so each
    pipeline can have its own schedule.  A run can raise several alerts.
    """
    w = Window.partitionBy("pipeline").orderBy("start_ts", "run_id")
    duration = F.unix_micros("end_ts") - F.unix_micros("start_ts")
    gap = F.unix_micros("start_ts") - F.unix_micros(F.lag("start_ts").over(w))
    limit = max_gap_seconds if isinstance(max_gap_seconds, Column) else F.lit(max_gap_seconds)
    staged = runs.select(
        "run_id",
        "pipeline",
        "start_ts",
        clean_code("status").alias("status"),
        duration.alias("duration"),
        gap.alias("gap"),
        limit.cast("bigint").alias("gap_limit"),
    )
    alerts = F.array_compact(
        F.array(
            F.when(F.col("status") == "FAILED", F.struct(F.lit("FAILED").alias("alert"), F.lit(None).cast("bigint").alias("detail"))),
            F.when(F.col("duration") > max_duration_seconds * 1000000, F.struct(F.lit("SLOW").alias("alert"), _whole_seconds(F.col("duration")).alias("detail"))),
            F.when(F.col("gap") > F.col("gap_limit") * 1000000, F.struct(F.lit("GAP").alias("alert"), _whole_seconds(F.col("gap")).alias("detail"))),
        )
    )
    return staged.select("run_id", "pipeline", "start_ts", F.explode(alerts).alias("a")).select(
        "run_id", "pipeline", "start_ts", F.col("a.alert").alias("alert"), F.col("a.detail").alias("detail_seconds")
    )


# Reference SQL (DuckDB, raw tables as views) for the orphan-key checks.

ORPHAN_EVENTS_SQL = f"""
SELECT {clean_code_sql('e.shipment_id')} AS shipment_id, count(*) AS orphan_rows
FROM shipment_events AS e
WHERE NOT EXISTS (
    SELECT 1 FROM ({CONFORMED_SHIPMENTS_SQL}) AS s
    WHERE s.shipment_id = {clean_code_sql('e.shipment_id')}
)
GROUP BY 1
"""

ORPHAN_SHIPMENT_LINES_SQL = f"""
SELECT s.line_id, count(*) AS orphan_rows
FROM ({CONFORMED_SHIPMENTS_SQL}) AS s
WHERE s.line_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM demand_lines AS d WHERE d.line_id = s.line_id)
GROUP BY s.line_id
"""

LOAD_LINEAGE_SQL = f"""
WITH read AS (
    SELECT CAST(ingest_date AS DATE) AS ingest_date, count(*) AS rows_read
    FROM inventory_snapshot GROUP BY 1
), kept AS (
    SELECT ingest_date, count(*) AS rows_kept FROM ({LATEST_INVENTORY_SQL}) AS latest GROUP BY 1
)
SELECT r.ingest_date, r.rows_read, coalesce(k.rows_kept, 0) AS rows_kept,
       r.rows_read - coalesce(k.rows_kept, 0) AS rows_dropped
FROM read AS r LEFT JOIN kept AS k ON k.ingest_date = r.ingest_date
"""

# Run-log alerts with the schedules of the jobs: a two-hour gap limit for
# ingest_* and land_* pipelines, six hours for the others.
RUN_ALERTS_SQL = """
WITH staged AS (
    SELECT run_id, pipeline, start_ts AT TIME ZONE 'UTC' AS start_ts,
           upper(NULLIF(trim(status), '')) AS status,
           epoch_us(end_ts) - epoch_us(start_ts) AS duration_us,
           epoch_us(start_ts) - epoch_us(lag(start_ts) OVER (PARTITION BY pipeline ORDER BY start_ts, run_id)) AS gap_us,
           CASE WHEN starts_with(pipeline, 'ingest_') OR starts_with(pipeline, 'land_') THEN 7200 ELSE 21600 END
               AS gap_limit
    FROM pipeline_runs
)
SELECT run_id, pipeline, start_ts, 'FAILED' AS alert, CAST(NULL AS BIGINT) AS detail_seconds
FROM staged WHERE status = 'FAILED'
UNION ALL
SELECT run_id, pipeline, start_ts, 'SLOW', CAST(trunc(duration_us / 1000000) AS BIGINT)
FROM staged WHERE duration_us > CAST(900 AS BIGINT) * 1000000
UNION ALL
SELECT run_id, pipeline, start_ts, 'GAP', CAST(trunc(gap_us / 1000000) AS BIGINT)
FROM staged WHERE gap_us > CAST(gap_limit AS BIGINT) * 1000000
"""

# The purchase-order rule report with the rules of the jobs.
PURCHASE_ORDER_RULE_REPORT_SQL = f"""
WITH c AS ({CLEANSED_PURCHASE_ORDERS_SQL}),
failed AS (
    SELECT 'order_qty_not_null' AS rule_name, count(*) FILTER (WHERE order_qty IS NULL) AS rows_failed FROM c
    UNION ALL
    SELECT 'order_qty_range', count(*) FILTER (WHERE order_qty < 1 OR order_qty > 100000) FROM c
    UNION ALL
    SELECT 'status_allowed', count(*) FILTER (WHERE status NOT IN ('OPEN', 'CLOSED', 'CANCELLED')) FROM c
    UNION ALL
    SELECT 'date_order', count(*) FILTER (WHERE NOT (expected_delivery_date >= order_date)) FROM c
    UNION ALL
    SELECT 'unit_cost_not_null', count(*) FILTER (WHERE unit_cost_usd IS NULL) FROM c
    UNION ALL
    SELECT 'unique_po_per_ingest',
           (SELECT count(*) FROM c) - (SELECT count(*) FROM (SELECT DISTINCT cloud_po_id, ingest_date FROM c) AS k)
)
SELECT rule_name, (SELECT count(*) FROM c) AS rows_checked, CAST(rows_failed AS BIGINT) AS rows_failed,
       rows_failed / NULLIF((SELECT count(*) FROM c), 0) AS failure_rate
FROM failed
"""

ORPHAN_INVENTORY_SKUS_SQL = f"""
SELECT c.plant_id, c.sku, count(*) AS orphan_rows
FROM ({CLEANSED_INVENTORY_SQL}) AS c
WHERE len(c.reject_reasons) = 0
  AND NOT EXISTS (SELECT 1 FROM products AS p WHERE upper(NULLIF(trim(p.sku), '')) = c.sku)
GROUP BY c.plant_id, c.sku
"""

# Daily inventory drift with the jobs' settings: seven prior dates, 20% tolerance.
INVENTORY_DRIFT_SQL = f"""
WITH per_period AS (
    SELECT snapshot_date, CAST(count(*) AS DOUBLE) AS row_count,
           avg(CASE WHEN on_hand_qty IS NULL THEN 1 ELSE 0 END) AS null_rate_on_hand,
           avg(on_hand_qty) AS mean_on_hand
    FROM ({LATEST_INVENTORY_SQL}) AS latest
    WHERE snapshot_date IS NOT NULL
    GROUP BY snapshot_date
), long AS (
    SELECT snapshot_date, 'row_count' AS metric, row_count AS value FROM per_period
    UNION ALL SELECT snapshot_date, 'null_rate_on_hand', null_rate_on_hand FROM per_period
    UNION ALL SELECT snapshot_date, 'mean_on_hand', mean_on_hand FROM per_period
), based AS (
    SELECT *, avg(value) OVER (
        PARTITION BY metric ORDER BY snapshot_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline
    FROM long
)
SELECT snapshot_date, metric, value, baseline,
       coalesce(abs(value - baseline) > 0.2 * abs(baseline), FALSE) AS is_flagged
FROM based
"""
