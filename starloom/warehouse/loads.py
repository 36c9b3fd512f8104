"""One job per warehouse table, for schedulers that load the tables separately.

Each job reads the sources with declared schemas, rejects an empty result or a null or duplicate key, overwrites
the stored table, logs the row count and returns the stored rows. Without `warehouse_dir` it loads into a
temporary warehouse. Downstream tables that reference the loaded table's keys are not rebuilt; run their own jobs
or use `refresh_table`, which rebuilds them too.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import model
from starloom.plans.geography import build_collated_geography
from starloom.sources.tables import Sources
from starloom.warehouse.refresh import refresh
from starloom.warehouse.tables import Warehouse


def dim_date(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the date dimension: every day of the years that online orders span, padded by one year on each side."""
    return _load(spark, source_dir, warehouse_dir, model.DIM_DATE)


def dim_order_channel(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the sales channels that occur in orders."""
    return _load(spark, source_dir, warehouse_dir, model.DIM_ORDER_CHANNEL)


def dim_sales_territory(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the territories with their countries, excluding territories without a matching country."""
    return _load(spark, source_dir, warehouse_dir, model.DIM_SALES_TERRITORY)


def dim_delivery_method(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the delivery methods, using the source system's natural keys."""
    return _load(spark, source_dir, warehouse_dir, model.DIM_DELIVERY_METHOD)


def dim_payment_method(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the card types, with surrogate keys starting at 1, and the default member 0 for orders without a card."""
    return _load(spark, source_dir, warehouse_dir, model.DIM_PAYMENT_METHOD)


def dim_geography(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the distinct cities of each state, with consecutive surrogate keys, country and territory."""
    return _load(spark, source_dir, warehouse_dir, model.DIM_GEOGRAPHY)


def dim_product(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all products with their subcategory and category, including uncategorized products."""
    return _load(spark, source_dir, warehouse_dir, model.DIM_PRODUCT)


def dim_customer(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load geography, and then every customer with their name and the geography key of their primary address."""
    return _load(
        spark, source_dir, warehouse_dir, model.DIM_GEOGRAPHY, model.DIM_CUSTOMER
    )


def fact_online_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the payment methods, and then every online order line with its keys, prices, freight and cost."""
    return _load(
        spark,
        source_dir,
        warehouse_dir,
        model.DIM_PAYMENT_METHOD,
        model.FACT_ONLINE_SALES,
    )


def dim_geography_collated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return geography deduplicated under a case-insensitive collation, with the number of spellings merged per city."""
    return build_collated_geography(Sources(spark, source_dir)).select(
        *model.DIM_GEOGRAPHY.columns, "spellings"
    )


def _load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    *tables: model.Table
) -> DataFrame:
    warehouse = Warehouse.at(spark, warehouse_dir)
    refresh(Sources(spark, source_dir), warehouse, tables)
    return warehouse.table(tables[-1])
