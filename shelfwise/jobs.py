"""One job per published result: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the raw tables as ``<name>.parquet``.  Jobs that the
project defines as writing a table (validated and quarantined rows, the
resolved order table, the snapshot table, the KPI mart) write it below the
session's output folder (see ``shelfwise.session.output_dir``) and return the
stored rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import month_start
from shelfwise.horizon import YEAR_2026
from shelfwise.operators import counts, ledger, logistics, master_data, measures, purchasing, quality, restatement, supply
from shelfwise.plans.csv_io import export_sorted_csv
from shelfwise.plans.model import InventoryModel
from shelfwise.plans.storage import open_months, stage_table, table_location, write_table
from shelfwise.sources.raw import RAW_TABLES, RawTables

H = YEAR_2026
KEY = ["sku_id", "warehouse_id"]


def _model(spark: SparkSession, tables_dir: str, **kw) -> InventoryModel:
    """The model of one job."""
    return InventoryModel(spark, tables_dir, H, **kw)


# -- validation --------------------------------------------------------------


def validate_sales_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status per distinct order line; valid rows to a clean table, the rest to quarantine."""
    v = _model(spark, tables_dir).validated_orders
    raw_cols = [c for c in RawTables(spark, tables_dir).sales_orders.columns]
    out = v.select(*raw_cols, "warehouse_id", "status")
    clean = write_table(out.filter(F.col("status") == "valid").drop("status"), table_location(spark, "clean", "sales_orders"))
    bad = write_table(out.filter(F.col("status") != "valid"), table_location(spark, "quarantine", "sales_orders"))
    cols = ["order_id", "sku_id", "store_id", "order_date", "warehouse_id"]
    return clean.select(*cols, F.lit("valid").alias("status")).unionByName(bad.select(*cols, "status"))


def validate_purchase_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status per distinct PO; valid rows to a clean table, the rest to quarantine."""
    v = _model(spark, tables_dir).validated_pos
    clean = write_table(v.filter(F.col("status") == "valid").drop("status"), table_location(spark, "clean", "purchase_orders"))
    bad = write_table(v.filter(F.col("status") != "valid"), table_location(spark, "quarantine", "purchase_orders"))
    cols = ["po_id", "sku_id", "warehouse_id", "order_date"]
    return clean.select(*cols, F.lit("valid").alias("status")).unionByName(bad.select(*cols, "status"))


# -- ledger ------------------------------------------------------------------


def stock_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stock key seen in valid orders or valid POs."""
    return _model(spark, tables_dir).keys


def stock_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand rate, safety stock and reorder point per stock key."""
    return _model(spark, tables_dir).policy


def daily_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units received per stock key and day from valid POs."""
    return ledger.daily_receipts(_model(spark, tables_dir).valid_pos)


def allocate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill of every valid order, served first come first served from book stock; unmet demand is lost."""
    return _model(spark, tables_dir).allocated


def daily_stock_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-of-day book stock for every stock key on every day of 2026, idle days included."""
    return _model(spark, tables_dir).ledger


def in_transit_qty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units on order but not yet received per stock key and day of 2026."""
    return _model(spark, tables_dir).positions.select(*KEY, "snapshot_date", "in_transit_qty", "open_po_count")


def daily_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested, filled and lost units per stock key and order day."""
    return ledger.daily_demand(_model(spark, tables_dir).allocated)


def route_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid orders with their store's warehouse, region and promised delivery date."""
    return ledger.route_orders(_model(spark, tables_dir).validated_orders)


def ledger_balance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, opening plus receipts minus fills against the ledger's closing stock."""
    m = _model(spark, tables_dir)
    return ledger.ledger_balance_check(m.positions, m.allocated, m.valid_pos, H)


def sales_orders_resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct order with its allocation merged in, written as the order table."""
    return write_table(_model(spark, tables_dir).resolved_orders, table_location(spark, "tables", "sales_orders"))


def inventory_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily snapshot table, written partitioned by month."""
    snaps = _model(spark, tables_dir).snapshots.withColumn("month", month_start("snapshot_date"))
    with open_months(spark):
        written = write_table(snaps, table_location(spark, "tables", "inventory_snapshots"), partition_by=["month"])
    return written.drop("month")


def trace_receipts_to_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received POs and the store orders that their units filled, as a recall of a faulty delivery needs."""
    m = _model(spark, tables_dir)
    return supply.trace_receipts_to_orders(m.sourced, m.valid_pos, m.opening, H)


def stock_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of the stock left at the end of 2026 per stock key, when the oldest units leave first."""
    m = _model(spark, tables_dir)
    return supply.stock_age(m.positions, m.valid_pos, H)


def lost_sales_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lost units by what supply was doing: a PO late, the last one short, not yet due, or none open."""
    m = _model(spark, tables_dir)
    return supply.lost_sales_causes(m.positions, m.valid_pos, H)


def count_corrected_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily ledger when each observed count corrects the stock that later orders draw on."""
    m = _model(spark, tables_dir)
    return restatement.count_corrected_ledger(m.positions, restatement.count_corrections(m.raw.physical_counts))


def month_close_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far order lines loaded after month end changed each month's fills and closing stock."""
    m = _model(spark, tables_dir)
    m.stage_ledger("loaded_at")
    return restatement.month_close_restatement(m.valid_orders, m.positions, H)


def export_sorted_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales orders by date and snapshots by stock key as sorted CSV, with an index to find lines."""
    tables = {
        "sales_orders": (sales_orders_resolved(spark, tables_dir), ["order_date", "order_id"]),
        "inventory_snapshots": (inventory_snapshots(spark, tables_dir), [*KEY, "snapshot_date"]),
    }
    indexes = [
        export_sorted_csv(df, table_location(spark, "sorted", f"{name}.csv"), order).select(F.lit(name).alias("table_name"), "*")
        for name, (df, order) in tables.items()
    ]
    return indexes[0].unionByName(indexes[1])


def carry_in_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key-days where counting POs ordered before the horizon changes in-transit quantity."""
    pos = _model(spark, tables_dir, literal_transit=True).positions
    return pos.filter(F.col("in_transit_qty") != F.col("literal_transit_qty")).select(
        *KEY, "snapshot_date", F.col("in_transit_qty").alias("carry_in_qty"), F.col("literal_transit_qty").alias("literal_qty")
    )


def in_transit_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and value in transit per warehouse and day."""
    m = _model(spark, tables_dir)
    cost = m.raw.products.select("sku_id", "unit_cost")
    return (
        m.positions.join(cost, "sku_id", "left")
        .groupBy("warehouse_id", "snapshot_date")
        .agg(
            F.sum("in_transit_qty").cast("long").alias("in_transit_units"),
            F.sum(F.coalesce(F.col("in_transit_qty") * F.col("unit_cost"), F.lit(0.0))).alias("in_transit_value"),
            F.sum("open_po_count").cast("long").alias("open_po_count"),
        )
    )


# -- counts ------------------------------------------------------------------


def count_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows with the SKU's class, whether the day is a count day, and days since the last one."""
    return _model(spark, tables_dir).scheduled


def expected_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected shelf quantity on each count day after linear shrinkage."""
    return _model(spark, tables_dir).expected.select(
        *KEY, "snapshot_date", "theoretical_stock", "days_since_count", "counted_qty", "shrinkage_qty"
    )


def count_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The emitted count table: one numbered row per expected count."""
    return counts.count_events(_model(spark, tables_dir).expected)


def _attached(m: InventoryModel) -> DataFrame:
    return counts.attach_counts(
        m.ledger.select(*KEY, "snapshot_date", "theoretical_stock"), m.raw.physical_counts
    )


def attach_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily ledger with the observed count of each key and day, when there is one."""
    return _attached(_model(spark, tables_dir))


def last_known_physical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest observed count carried forward per key and day."""
    return counts.last_known_physical(_attached(_model(spark, tables_dir)))


def count_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net and absolute count variance and accuracy per count type."""
    return counts.count_accuracy(RawTables(spark, tables_dir).physical_counts)


def count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each observed count beside the ledger's book stock for its key and day."""
    m = _model(spark, tables_dir)
    return counts.count_reconciliation(m.raw.physical_counts, m.ledger)


def count_schedule_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled, done, missed and extra count days per counting key."""
    r = RawTables(spark, tables_dir)
    return counts.count_schedule_compliance(r.physical_counts, r.products, H)


def shrinkage_by_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly shrinkage per warehouse from observed counts, in units and at cost."""
    r = RawTables(spark, tables_dir)
    return counts.shrinkage_by_warehouse(r.physical_counts, r.products)


def days_since_last_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stock key, the last observed count of 2026 and the days without one at year end."""
    m = _model(spark, tables_dir)
    return counts.days_since_last_count(m.keys, m.raw.physical_counts, H)


# -- shipments ---------------------------------------------------------------


def build_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments of filled orders; filled orders that cannot ship are listed with the reason."""
    m = _model(spark, tables_dir)
    m.shipment_candidates = stage_table(m.shipment_candidates, "shipment_candidates")
    write_table(logistics.unshipped_orders(m.shipment_candidates), table_location(spark, "quarantine", "unshipped_orders"))
    return m.shipments


def carrier_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured carrier punctuality from the built shipments beside the declared reliability."""
    m = _model(spark, tables_dir)
    return logistics.carrier_scorecard(m.shipments_with_plan, m.raw.carriers)


def shipment_distance_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time rate and lateness of shipments by distance band."""
    return logistics.shipment_distance_bands(_model(spark, tables_dir).shipments_with_plan)


def carrier_delay_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of days late per carrier with share and cumulative share."""
    return logistics.carrier_delay_distribution(_model(spark, tables_dir).shipments_with_plan)


def approx_delivery_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days late per carrier, in one aggregate pass."""
    return logistics.delivery_delay_quantiles(_model(spark, tables_dir).shipments_with_plan)


def replenishment_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve evenly spaced planned POs per SKU from its supplier's lead time, with jitter."""
    r = RawTables(spark, tables_dir)
    return logistics.replenishment_calendar(r.products, r.suppliers, H, jitter=r.calendar_jitter)


# -- service measures --------------------------------------------------------


def fill_rate_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit fill rate, lost units and stock-out orders per stock key over 2026."""
    return measures.fill_rate_by_key(_model(spark, tables_dir).allocated, H)


def store_service_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly fill rate, full orders and on-time delivery per store."""
    return measures.store_service_level(_model(spark, tables_dir).allocated, H)


def lost_sales_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lost units and their value at unit cost per category and month."""
    m = _model(spark, tables_dir)
    return measures.lost_sales_value(m.allocated, m.raw.products, H)


def order_delivery_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Early, on-day and late deliveries of filled orders per warehouse and month."""
    return measures.order_delivery_performance(_model(spark, tables_dir).allocated)


def top_lost_sales_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 SKUs that lost the most units to stock-outs in 2026."""
    return measures.top_lost_sales_skus(_model(spark, tables_dir).allocated, H)


def stockout_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock-out days per key, the longest run of them, and lost units."""
    return measures.stockout_days(_model(spark, tables_dir).ledger, H)


def reorder_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key-days where stock plus stock on order is at or below the reorder point."""
    return measures.reorder_alerts(_model(spark, tables_dir).snapshots)


def days_of_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end stock per key as days of that month's mean daily demand."""
    return measures.days_of_cover(_model(spark, tables_dir).ledger)


def inventory_value_by_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end units and value of book stock per warehouse and category."""
    m = _model(spark, tables_dir)
    return measures.inventory_value_by_warehouse(m.ledger, m.raw.products)


def warehouse_capacity_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily book stock per warehouse against its capacity."""
    m = _model(spark, tables_dir)
    return measures.warehouse_capacity_utilisation(m.ledger, m.raw.warehouses, H)


def inventory_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled units over mean daily book stock per key, with implied days of cover."""
    return measures.inventory_turnover(_model(spark, tables_dir).ledger, H)


def slow_moving_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys holding stock at year end with no fill in the last 90 days."""
    m = _model(spark, tables_dir)
    return measures.slow_moving_keys(m.ledger, m.raw.products, H)


def warehouse_flow_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly received, requested, filled and lost units and month-end stock per warehouse."""
    return measures.warehouse_flow_summary(_model(spark, tables_dir).ledger)


def monthly_kpi_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline measures per month, written as a mart table."""
    m = _model(spark, tables_dir)
    mart = measures.monthly_kpi_mart(m.allocated, m.receipt_performance, m.shipments_with_plan, m.raw.physical_counts, H)
    return write_table(mart, table_location(spark, "marts", "monthly_kpi_mart"))


def demand_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 SKUs with the most requested units and their share of all demand."""
    return measures.demand_concentration(_model(spark, tables_dir).valid_orders)


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after their order date order lines reach the system."""
    return measures.late_arrival_profile(RawTables(spark, tables_dir).sales_orders)


def approx_distinct_skus_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and estimated distinct SKUs per store in 2026 from one aggregate pass."""
    return measures.distinct_skus_per_store(_model(spark, tables_dir).valid_orders, H)


# -- purchasing --------------------------------------------------------------


def receipt_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid PO: days late, units short, on time, in full, OTIF and lead time."""
    return _model(spark, tables_dir).receipt_performance.select(
        "po_id", "supplier_id", "sku_id", "warehouse_id", "delay_days", "on_time", "short_qty", "in_full", "otif", "lead_time_days"
    )


def supplier_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured supplier reliability from POs beside the declared score and lead time."""
    m = _model(spark, tables_dir)
    return purchasing.supplier_scorecard(m.receipt_performance, m.raw.suppliers)


def po_otif_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly on-time, in-full and OTIF rates of received POs per warehouse."""
    return purchasing.po_otif_by_month(_model(spark, tables_dir).receipt_performance)


def open_purchase_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """POs still in transit at the end of 2026 with how long they have been open."""
    return purchasing.open_purchase_orders(_model(spark, tables_dir).valid_pos, H)


def purchase_spend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered units and spend per supplier region and order month."""
    m = _model(spark, tables_dir)
    return purchasing.purchase_spend_by_month(m.valid_pos, m.raw.products, m.raw.suppliers)


def supplier_lead_time_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lead-time distribution per supplier: min, median, 90th percentile, max, mean."""
    m = _model(spark, tables_dir)
    return purchasing.supplier_lead_time_stats(m.valid_pos, m.raw.suppliers)


def approx_lead_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of supplier lead time per supplier and warehouse."""
    m = _model(spark, tables_dir)
    return purchasing.lead_time_quantiles(m.valid_pos, m.raw.suppliers)


# -- master data and quality -------------------------------------------------


def classify_abc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ABC classes from measured demand value (20% A, 30% B, 50% C of products)."""
    m = _model(spark, tables_dir)
    return master_data.classify_abc(m.raw.products, m.valid_orders)


def abc_class_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared against measured ABC classes: SKU counts, demand value and share per pair."""
    m = _model(spark, tables_dir)
    return master_data.abc_class_drift(m.raw.products, master_data.classify_abc(m.raw.products, m.valid_orders))


def conform_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with rounded cost and weight, trimmed category and class, and the coded label."""
    return master_data.conform_products(RawTables(spark, tables_dir).products)


def conform_partner_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier and carrier reliability scores clamped to their ranges and rounded."""
    r = RawTables(spark, tables_dir)
    return master_data.conform_partner_scores(r.suppliers, r.carriers)


def conform_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse and store labels, with each store's warehouse when that warehouse exists."""
    r = RawTables(spark, tables_dir)
    return master_data.conform_locations(r.warehouses, r.stores)


def referential_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dangling references for every foreign key among the raw tables."""
    r = RawTables(spark, tables_dir)
    return quality.dangling_references({n: r.get(n) for n in RAW_TABLES})


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeats and conflicting key values per raw table."""
    r = RawTables(spark, tables_dir)
    return quality.duplicate_row_report({n: r.get(n) for n in RAW_TABLES})


# -- build, export and load --------------------------------------------------


def build_inventory_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate, allocate, run the ledger, counts and shipments; write the ten output tables."""
    from shelfwise.plans.build import build_inventory_tables as build

    return build(spark, tables_dir, table_location(spark, "build"))


def _built(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    from shelfwise.plans.build import built_tables

    build_inventory_tables(spark, tables_dir)
    return built_tables(spark, table_location(spark, "build"))


def export_tables_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, then write each output table as one headed CSV folder."""
    from shelfwise.plans.csv_io import export_csv

    return export_csv(_built(spark, tables_dir), table_location(spark, "csv"))


def load_csv_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the build as CSV, then full-refresh load the folder into namespace ``raw``."""
    from shelfwise.plans.csv_io import load_csv_directory as load

    export_tables_csv(spark, tables_dir)
    return load(spark, table_location(spark, "csv"), table_location(spark, "warehouse"), "raw")


def csv_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column types inferred when reading the exported CSV files back."""
    from shelfwise.plans.csv_io import infer_csv_schema

    export_tables_csv(spark, tables_dir)
    return infer_csv_schema(spark, table_location(spark, "csv"))


JDBC_URL_CONF = "spark.shelfwise.jdbcUrl"
JDBC_DRIVER_CONF = "spark.shelfwise.jdbcDriver"
EMBEDDED_DERBY_URL = "jdbc:derby:memory:shelfwise;create=true"
EMBEDDED_DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def load_tables_jdbc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, then replace the ten tables in schema ``raw`` of the database named by the session.

    The URL comes from ``spark.shelfwise.jdbcUrl``; without it the tables go to
    an embedded in-memory Derby database inside the Spark driver, which only
    that process can see.
    """
    from shelfwise.plans.jdbc import _connect, connection_properties, load_tables_jdbc as load

    url = spark.conf.get(JDBC_URL_CONF, None)
    driver = spark.conf.get(JDBC_DRIVER_CONF, None)
    if not url:
        url, driver = EMBEDDED_DERBY_URL, EMBEDDED_DERBY_DRIVER
        conn = _connect(spark, url, connection_properties(driver))
        try:
            rs = conn.getMetaData().getSchemas()
            have = set()
            while rs.next():
                have.add(rs.getString(1).upper())
            if "RAW" not in have:
                conn.createStatement().executeUpdate("CREATE SCHEMA raw")
        finally:
            conn.close()
    return load(spark, _built(spark, tables_dir), url, "raw", driver)


def publish_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging and intermediate views and mart tables, each layer in its own namespace."""
    from shelfwise.plans.layers import publish_layers as publish

    m = _model(spark, tables_dir)
    # Several marts read these columns of the shipments.
    dates = ["promised_delivery_date", "actual_delivery_date"]
    m.shipments_with_plan = stage_table(m.shipments_with_plan.select("carrier_id", *dates, "raw_distance_km"), "shipments")
    marts = {
        "fill_rate_by_key": measures.fill_rate_by_key(m.allocated, H),
        "supplier_scorecard": purchasing.supplier_scorecard(m.receipt_performance, m.raw.suppliers),
        "carrier_scorecard": logistics.carrier_scorecard(m.shipments_with_plan, m.raw.carriers),
        "monthly_kpi_mart": measures.monthly_kpi_mart(m.allocated, m.receipt_performance, m.shipments_with_plan, m.raw.physical_counts, H),
        "warehouse_flow_summary": measures.warehouse_flow_summary(m.ledger),
    }
    return publish(spark, tables_dir, marts, table_location(spark, "warehouse"))


def generate_and_load_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the tables, then (only if the build succeeded) export them as CSV and load them."""
    from shelfwise.plans.pipeline import build_then_load

    return build_then_load(spark, tables_dir, table_location(spark, "run"))


# -- streaming ---------------------------------------------------------------


def stream_order_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream order lines into a clean table once per order id, quarantining bad lines."""
    from shelfwise.streaming.orders import order_intake

    clean, _ = order_intake(spark, tables_dir, table_location(spark, "streams", "order_intake"))
    first = ["order_id", "sku_id", "store_id", "warehouse_id"]
    return clean.select(*first, *[c for c in clean.columns if c not in first])


def stream_daily_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested units per stock key and order day, kept current as lines stream in."""
    from shelfwise.streaming.orders import daily_demand_stream

    return daily_demand_stream(spark, tables_dir, table_location(spark, "streams", "daily_demand_by_key"))


def stream_stock_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill of each valid order decided when it arrives, first come first served by arrival."""
    from shelfwise.streaming.orders import allocation_stream

    return allocation_stream(spark, tables_dir, table_location(spark, "streams", "stock_fills"), H)


# -- incremental runs --------------------------------------------------------


def incremental_stock_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger built month by month, resuming after the last finished month."""
    from shelfwise.plans.incremental import incremental_stock_ledger as run

    return run(spark, tables_dir, table_location(spark, "incremental", "stock_ledger"), H)


def incremental_allocation_by_load_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocation brought up to date with the orders loaded since the last run; a backlog is worked off 100 days at a time."""
    from shelfwise.plans.incremental_allocation import allocate_by_load_date

    return allocate_by_load_date(spark, tables_dir, table_location(spark, "incremental", "allocation"), H, days_per_batch=100)


# -- models and planning -----------------------------------------------------


LATENESS_CUTOFF = dt.date(2026, 10, 1)


def po_lateness_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-arrival probability of POs promised from October 2026, learned from earlier receipts."""
    from shelfwise.operators.lateness import train_and_score

    m = _model(spark, tables_dir)
    return train_and_score(m.valid_pos, m.raw.suppliers, LATENESS_CUTOFF, table_location(spark, "models", "po_lateness"))


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily requested units per stock key for the four weeks after the horizon."""
    from shelfwise.operators.planning import demand_forecast as forecast

    m = _model(spark, tables_dir)
    return forecast(m.valid_orders, m.keys, H.end)


def reorder_feedback_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily ledger with reorder points that place new POs as the year runs."""
    from shelfwise.operators.planning import reorder_feedback_ledger as run

    m = _model(spark, tables_dir)
    return run(m.busy_days, m.policy, m.raw.products, m.raw.suppliers)


def unshipped_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled orders that did not become a shipment, with the reason."""
    return logistics.unshipped_orders(_model(spark, tables_dir).shipment_candidates)


def count_cost_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cycle-count effort per ABC class against the shrinkage it finds."""
    raw = RawTables(spark, tables_dir)
    return counts.count_cost_by_class(raw.physical_counts, raw.products)


def delivery_date_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier and month, how often a shipment's delivery date is the one its order gives."""
    return logistics.delivery_date_agreement(_model(spark, tables_dir).shipments_with_plan)
