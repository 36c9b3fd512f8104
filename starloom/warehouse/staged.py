"""Fact table load split into extract, transform and load stages that share only a directory of JSON files.

A scheduler can run and retry each stage independently. The single-plan load in `loads` is faster and gives the same rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starloom.functions.money import with_money_columns
from starloom.functions.records import parse_amount, parse_day
from starloom.operators.compare import union_all
from starloom.operators.skew import find_hot_keys, split_by_hot_keys
from starloom.plans.fact import (
    with_overflow_checks,
    with_delivery_cost,
    with_order_keys,
    with_payment_method,
    with_prices,
)
from starloom.plans.model import DIM_PAYMENT_METHOD, FACT_ONLINE_SALES
from starloom.plans.star import SOURCES_BY_TABLE, SourceStarSchema
from starloom.runtime.scratch import materialize, allocate_scratch_folder
from starloom.sources.json_stage import read_stage, read_stage_text, write_stage
from starloom.sources.schemas import AMOUNT_TYPE, ID_TYPE, TIME
from starloom.sources.structure import validate_source_schemas
from starloom.sources.tables import Sources
from starloom.warehouse.tables import Warehouse

EXTRACT_COLUMNS = {
    "order_key": "string",
    "order_line_number": "int",
    "customer_id": ID_TYPE,
    "product_id": ID_TYPE,
    "territory_id": ID_TYPE,
    "ship_method_id": ID_TYPE,
    "card_type": "string",
    "order_date": TIME,
    "ship_date": TIME,
    "order_qty": "smallint",
    "unit_price": AMOUNT_TYPE,
    "unit_price_discount": "decimal(5,4)",
    "line_total": "decimal(18,6)",
    "freight": AMOUNT_TYPE,
    "sub_total": AMOUNT_TYPE,
    "product_cost": AMOUNT_TYPE,
}
STAGES = ("extract", "transform", "load")

_FINISHED_STAGES_KEY = "staged_load.finished"


def extract(sources: Sources, staging_dir: str) -> str:
    """Stage the online order lines with their card type and unrounded cost, and return the output directory."""
    validate_source_schemas(sources, SOURCES_BY_TABLE[FACT_ONLINE_SALES])
    columns = [
        "effective_cost" if name == "product_cost" else name for name in EXTRACT_COLUMNS
    ]
    return write_stage(
        SourceStarSchema(sources).sales_lines(*columns).toDF(*EXTRACT_COLUMNS),
        staging_dir,
        "extract",
    )


def transform(extract_dir: str, warehouse: Warehouse, staging_dir: str) -> str:
    """Transform a staged extract into fact rows and return the output directory. Malformed values fail the stage."""
    payment_methods_df = warehouse.loaded_table(DIM_PAYMENT_METHOD)
    amount_columns = (
        "unit_price",
        "unit_price_discount",
        "line_total",
        "freight",
        "sub_total",
        "product_cost",
    )
    parse_exprs = {name: parse_amount(name) for name in amount_columns}
    parse_exprs |= {name: parse_day(name) for name in ("order_date", "ship_date")}
    lines_df = materialize(
        read_stage_text(warehouse.spark, extract_dir, EXTRACT_COLUMNS).withColumns(
            parse_exprs
        )
    )

    online_df = with_payment_method(lines_df, payment_methods_df).withColumn(
        "online_order_flag", lit(True)
    )
    priced_df = with_prices(with_order_keys(online_df))
    hot_keys = find_hot_keys(lines_df, "order_key")
    splits = (
        [priced_df]
        if hot_keys is None
        else split_by_hot_keys(priced_df, "order_key", hot_keys)
    )
    delivery_cost_df = union_all(
        with_delivery_cost(df, "order_key", "order_line_number", is_hot)
        for df, is_hot in zip(splits, (False, True))
    )
    fact_df = with_money_columns(
        delivery_cost_df, {"product_cost": col("product_cost")}
    )
    return write_stage(
        FACT_ONLINE_SALES.typed(with_overflow_checks(fact_df)), staging_dir, "transform"
    )


def load(transform_dir: str, warehouse: Warehouse) -> int:
    """Validate the staged fact rows, overwrite the fact table with them, and return the row count."""
    column_types = {
        column.name: column.stored_type for column in FACT_ONLINE_SALES.fields
    }
    fact_df = read_stage(warehouse.spark, transform_dir, column_types)
    return warehouse.publish(
        FACT_ONLINE_SALES, fact_df, marks={_FINISHED_STAGES_KEY: {}}
    )


def run_stages(
    sources: Sources, warehouse: Warehouse, last_stage: str = "load"
) -> None:
    """Run the stages up to and including `last_stage`, skipping any completed by an earlier unfinished run."""
    requested_stages = STAGES[: STAGES.index(last_stage) + 1]
    staging_dir = warehouse.path("_staging")
    stage_outputs = warehouse.marks().get(_FINISHED_STAGES_KEY, {})
    if "extract" not in stage_outputs:
        stage_outputs["extract"] = extract(sources, staging_dir)
        warehouse.commit(marks={_FINISHED_STAGES_KEY: stage_outputs})
    if "transform" in requested_stages and "transform" not in stage_outputs:
        stage_outputs["transform"] = transform(
            stage_outputs["extract"], warehouse, staging_dir
        )
        warehouse.commit(marks={_FINISHED_STAGES_KEY: stage_outputs})
    if "load" in requested_stages:
        load(stage_outputs["transform"], warehouse)


def fact_extract_stage(
    spark: SparkSession, source_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Run only the extract stage and return its output, read back from the staged files."""
    extract_dir = extract(
        Sources(spark, source_dir),
        staging_dir or allocate_scratch_folder(spark, "staging"),
    )
    return read_stage(spark, extract_dir, EXTRACT_COLUMNS)
