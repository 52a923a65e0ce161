"""Type-2 history of slowly changing attributes, incremental upkeep and as-of joins.

History is built from an observation log: one observation per key and date.
A version opens at a key's first observation and at every observation whose
compared attributes differ from the previous observation's, so A, B, A is
three versions and a late observation can split a version.  Because the
history is a pure function of the log, an incremental run that rebuilds the
touched keys from the log equals a full rebuild, and replays change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylake.functions.parse import clean_code, clean_code_sql, clean_text, clean_text_sql
from supplylake.operators.silver import LATEST_INVENTORY_SQL, LATEST_PURCHASE_ORDERS_SQL

HISTORY_COLUMNS = ("version", "valid_from", "valid_to", "is_current")


def one_observation_per_day(df: DataFrame, key: str, date: str, order: Sequence[Column]) -> DataFrame:
    """Reduce candidate observations to one per key and date, the first by ``order``."""
    w = Window.partitionBy(key, date).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def build_history(
    observations: DataFrame,
    key: str,
    date: str,
    attributes: Sequence[str],
    compare: Sequence[Column] | None = None,
) -> DataFrame:
    """Versions from one observation per (key, date).

    ``compare`` are the expressions that decide a change (default: the
    attributes themselves); NULL equals NULL.  Shown attributes are those of
    the observation that opens the version.
    """
    compare = list(compare) if compare is not None else [F.col(a) for a in attributes]
    by_date = Window.partitionBy(key).orderBy(date)
    staged = observations.select(
        key, date, *attributes, *[c.alias(f"_c{i}") for i, c in enumerate(compare)]
    )
    same_as_previous = F.lit(True)
    for i in range(len(compare)):
        same_as_previous = same_as_previous & F.col(f"_c{i}").eqNullSafe(F.lag(f"_c{i}").over(by_date))
    opens = staged.withColumn(
        "_opens", F.lag(date).over(by_date).isNull() | ~same_as_previous
    ).where("_opens")
    return opens.select(
        key,
        *attributes,
        F.row_number().over(by_date).cast("int").alias("version"),
        F.col(date).alias("valid_from"),
        F.lead(date).over(by_date).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def supplier_observations(purchase_orders: DataFrame) -> DataFrame:
    """Supplier name and country seen per supplier and ingest day.

    The day's observation is the order with the greatest ``cloud_po_id``
    (ties: greatest name, then country).
    """
    cands = purchase_orders.select(
        clean_code("supplier_id").alias("supplier_id"),
        F.col("ingest_date").alias("obs_date"),
        F.col("cloud_po_id"),
        clean_text("supplier_name").alias("supplier_name"),
        clean_text("supplier_country").alias("supplier_country"),
    ).where(F.col("supplier_id").isNotNull() & F.col("obs_date").isNotNull())
    order = [F.col("cloud_po_id").desc(), F.col("supplier_name").desc(), F.col("supplier_country").desc()]
    return one_observation_per_day(cands, "supplier_id", "obs_date", order).select(
        "supplier_id", "obs_date", "supplier_name", "supplier_country"
    )


def scd2_supplier(observations: DataFrame) -> DataFrame:
    """Supplier history; names and countries are compared ignoring case."""
    return build_history(
        observations,
        "supplier_id",
        "obs_date",
        ["supplier_name", "supplier_country"],
        [F.upper("supplier_name"), F.upper("supplier_country")],
    )


def product_observations(product_changes: DataFrame) -> DataFrame:
    """Cleansed product name and category per SKU and extract date.

    Repeated rows collapse.  A SKU absent from an extract has no observation
    that day, which is neither a change nor a delete.
    """
    cands = product_changes.select(
        clean_code("sku").alias("sku"),
        F.col("effective_date").alias("obs_date"),
        clean_text("product_name").alias("product_name"),
        clean_code("category").alias("category"),
    ).where(F.col("sku").isNotNull() & F.col("obs_date").isNotNull())
    return cands.distinct()


def scd2_product(observations: DataFrame) -> DataFrame:
    """Product history of name and category, compared exactly after cleansing.

    Of several observations on a date, such as a correction, the greatest
    (name, category) counts.
    """
    order = [F.col("product_name").desc(), F.col("category").desc()]
    observations = one_observation_per_day(observations, "sku", "obs_date", order)
    return build_history(observations, "sku", "obs_date", ["product_name", "category"])


def as_of_join(
    fact: DataFrame,
    history: DataFrame,
    key: str,
    at: str,
    hist_key: str | None = None,
) -> DataFrame:
    """Attach the version of ``key`` valid at ``at``: valid_from <= at < valid_to.

    A NULL ``valid_to`` is open.  Facts with no valid version (NULL ``at``,
    before the first version, unknown key) keep NULL version columns.  The
    equality on the key lets Spark hash-partition or broadcast the join;
    the date range is a residual condition on each key's few versions.
    """
    hist_key = hist_key or key
    h = history.withColumnRenamed(hist_key, "_hkey")
    cond = (
        (fact[key] == h["_hkey"])
        & (h["valid_from"] <= fact[at])
        & (h["valid_to"].isNull() | (fact[at] < h["valid_to"]))
    )
    return fact.join(h, cond, "left").drop("_hkey")


# Reference SQL (DuckDB, raw tables as views) for the type-2 histories and
# the as-of joins against them.


def _history_sql(observations: str, key: str, attributes: list[str], compare: list[str]) -> str:
    changed = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in compare)
    return f"""
SELECT {key}, {", ".join(attributes)},
       CAST(row_number() OVER v AS INTEGER) AS version,
       obs_date AS valid_from,
       lead(obs_date) OVER v AS valid_to,
       lead(obs_date) OVER v IS NULL AS is_current
FROM (
    SELECT *, lag(obs_date) OVER w IS NULL OR {changed} AS opens
    FROM ({observations}) AS observations
    WINDOW w AS (PARTITION BY {key} ORDER BY obs_date)
) AS flagged
WHERE opens
WINDOW v AS (PARTITION BY {key} ORDER BY obs_date)
"""


PRODUCT_OBSERVATIONS_SQL = f"""
SELECT sku, obs_date, product_name, category FROM (
    SELECT *, row_number() OVER (
        PARTITION BY sku, obs_date ORDER BY product_name DESC NULLS LAST, category DESC NULLS LAST) AS rn
    FROM (
        SELECT DISTINCT {clean_code_sql('sku')} AS sku, effective_date AS obs_date,
               {clean_text_sql('product_name')} AS product_name, {clean_code_sql('category')} AS category
        FROM product_changes
    ) AS cleansed
    WHERE sku IS NOT NULL AND obs_date IS NOT NULL
) AS ranked
WHERE rn = 1
"""

SUPPLIER_OBSERVATIONS_SQL = f"""
SELECT supplier_id, obs_date, supplier_name, supplier_country FROM (
    SELECT *, row_number() OVER (
        PARTITION BY supplier_id, obs_date
        ORDER BY cloud_po_id DESC NULLS LAST, supplier_name DESC NULLS LAST,
                 supplier_country DESC NULLS LAST) AS rn
    FROM (
        SELECT {clean_code_sql('supplier_id')} AS supplier_id, CAST(ingest_date AS DATE) AS obs_date, cloud_po_id,
               {clean_text_sql('supplier_name')} AS supplier_name,
               {clean_text_sql('supplier_country')} AS supplier_country
        FROM purchase_orders
    ) AS cleansed
    WHERE supplier_id IS NOT NULL AND obs_date IS NOT NULL
) AS ranked
WHERE rn = 1
"""

PRODUCT_HISTORY_SQL = _history_sql(PRODUCT_OBSERVATIONS_SQL, "sku", ["product_name", "category"], ["product_name", "category"])

SUPPLIER_HISTORY_SQL = _history_sql(
    SUPPLIER_OBSERVATIONS_SQL,
    "supplier_id",
    ["supplier_name", "supplier_country"],
    ["upper(supplier_name)", "upper(supplier_country)"],
)

SUPPLIER_AS_OF_SQL = f"""
SELECT f.cloud_po_id, f.supplier_id, f.order_date, h.version,
       h.supplier_name AS hist_supplier_name, h.supplier_country AS hist_supplier_country
FROM (
    SELECT cloud_po_id, {clean_code_sql('supplier_id')} AS supplier_id, order_date
    FROM ({LATEST_PURCHASE_ORDERS_SQL}) AS latest
) AS f
LEFT JOIN ({SUPPLIER_HISTORY_SQL}) AS h
  ON h.supplier_id = f.supplier_id AND h.valid_from <= f.order_date
 AND (h.valid_to IS NULL OR f.order_date < h.valid_to)
"""

PRODUCT_AS_OF_SQL = f"""
SELECT f.snapshot_date, f.plant_id, f.sku, f.on_hand_qty, h.version, h.product_name, h.category
FROM (
    SELECT snapshot_date, plant_id, {clean_code_sql('sku')} AS sku, on_hand_qty
    FROM ({LATEST_INVENTORY_SQL}) AS latest
) AS f
LEFT JOIN ({PRODUCT_HISTORY_SQL}) AS h
  ON h.sku = f.sku AND h.valid_from <= f.snapshot_date
 AND (h.valid_to IS NULL OR f.snapshot_date < h.valid_to)
"""
