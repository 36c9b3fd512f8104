"""Test dimension and fact table logic against hand-computed rows, and check the physical plans."""

import re
from decimal import Decimal

import pytest

from starloom.jobs import JOBS
from starloom.plans.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_ORDER_CHANNEL,
    FACT_ONLINE_SALES,
)
from starloom.plans.star import SourceStarSchema
from tests.shop import make_order_line, make_lookup_members, order
from tests.support import collect_sorted_rows, settings


def collect_fact_column(sources, column):
    return [
        row[-1]
        for row in collect_sorted_rows(
            SourceStarSchema(sources).sales_lines("sales_order_detail_id", column)
        )
    ]


def get_query_plan(df, capsys, mode="formatted"):
    df.explain(mode)
    return capsys.readouterr().out


def test_fact_rows_match_hand_computed_values(make_sources):
    order_dates = {"order_date": "2022-05-15 23:59:59", "ship_date": "2022-05-20"}
    sources = make_sources(
        sales_order_header=[
            order(
                7,
                customer_id=3,
                credit_card_id=1,
                freight=50,
                sub_total=1,
                **order_dates
            )
        ],
        sales_order_detail=[
            make_order_line(20, 7, order_qty=2, unit_price=100, line_total=200),
            make_order_line(
                10,
                7,
                unit_price="2024.994",
                unit_price_discount="0.1",
                line_total="1822.4946",
            ),
        ],
        credit_card=[{"credit_card_id": 1, "card_type": "Corvane"}],
        product=[{"product_id": 1, "standard_cost": "2.675"}],
    )
    formatted_rows = [
        " ".join(map(str, row))
        for row in collect_sorted_rows(
            SourceStarSchema(sources).table(FACT_ONLINE_SALES)
        )
    ]
    assert formatted_rows == [
        "SO7 1 3 1 None 1 1 None 20220515 20220520 1 2024.99 202.50 10 1822.49 45.06 2.67",
        "SO7 2 3 1 None 1 1 None 20220515 20220520 2 100.00 0.00 0 100.00 4.94 2.67",
    ]


def test_product_cost_uses_latest_effective_version(make_sources):
    versions = [
        ("2024-01-01", "2024-01-31", 1),
        ("2024-03-01", None, 2),
        ("2024-04-01", "2024-04-30", 3),
    ]
    expected_costs = {
        "2024-01-01": 1,
        "2024-01-31": 1,
        "2024-01-31 00:00:00.000001": 9,
        "2024-04-15": 3,
        "2024-05-01": 2,
    }
    sources = make_sources(
        sales_order_header=[
            order(order_id, order_date=order_date)
            for order_id, order_date in enumerate(expected_costs)
        ],
        sales_order_detail=[
            make_order_line(order_id, order_id)
            for order_id in range(len(expected_costs))
        ]
        + [make_order_line(9, 0, product_id=2)],
        product=[{"product_id": 1, "standard_cost": 9}],
        product_cost_history=[
            {
                "product_id": 1,
                "start_date": start,
                "end_date": end,
                "standard_cost": cost,
            }
            for start, end, cost in versions
        ],
    )
    assert collect_fact_column(sources, "product_cost") == [
        Decimal(cost) for cost in (*expected_costs.values(), 0)
    ]


def test_payment_method_lookup_uses_raw_card_type(make_sources):
    card_types = [None, "", " Quill", "Quill", "Tess "]
    sources = make_sources(
        credit_card=[
            {"credit_card_id": card_id, "card_type": card_type}
            for card_id, card_type in enumerate(card_types)
        ],
        sales_order_header=[
            order(card_id, credit_card_id=card_id) for card_id in range(6)
        ],
        sales_order_detail=[make_order_line(card_id, card_id) for card_id in range(6)],
    )
    assert collect_fact_column(sources, "payment_method_key") == [
        0,
        0,
        None,
        4,
        None,
        0,
    ]


def test_customer_gets_highest_geography_key_of_primary_city(make_sources):
    addresses = [(1, " ELM ", 51), (2, "Elm", 52), (3, "Ash", 51), (4, " ", 51)]
    entity_addresses = [
        (1, 1, 2),
        (1, 3, 2),
        (2, 99, 1),
        (2, 3, 5),
        (3, 4, 1),
        (3, 3, 2),
    ]
    sources = make_sources(
        lookup_member=make_lookup_members(),
        postal_address=[
            dict(zip(("address_id", "city", "state_province_id"), row))
            for row in addresses
        ],
        business_entity_address=[
            dict(zip(("business_entity_id", "address_id", "address_type_id"), row))
            for row in entity_addresses
        ],
        sales_customer=[
            {"customer_id": person_id, "person_id": person_id}
            for person_id in (1, 2, 3, 4)
        ],
    )
    keys_df = SourceStarSchema(sources).table(
        DIM_CUSTOMER, "customer_key", "geography_key"
    )
    assert collect_sorted_rows(keys_df) == [(1, 4), (2, 3), (3, None), (4, None)]


def test_date_and_channel_dimensions_are_derived_from_orders(make_sources):
    online_star = SourceStarSchema(
        make_sources(sales_order_header=[order(1, order_date="2024-02-29")])
    )
    date_keys = collect_sorted_rows(online_star.table(DIM_DATE, "date_key"))
    assert (date_keys[0], date_keys[-1], len(date_keys)) == (
        (20230101,),
        (20251231,),
        1096,
    )
    in_store_star = SourceStarSchema(
        make_sources(sales_order_header=[order(1, online_order_flag=False)])
    )
    assert in_store_star.table(DIM_DATE).isEmpty()
    assert collect_sorted_rows(in_store_star.table(DIM_ORDER_CHANNEL)) == [
        (2, "In-Store")
    ]


def test_fact_plan_shuffles_lines_by_order_id_only_once(spark, shop, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_query_plan(SourceStarSchema(shop).table(FACT_ONLINE_SALES), capsys)
    # One exchange for the lines and one for the headers; the window adds none.
    assert plan.count("hashpartitioning(sales_order_id") == 2
    assert "EqualTo(online_order_flag,true)" in plan
    assert "order_note" not in plan


def test_fact_codegen_stays_below_jit_method_size_limit(spark, shop, capsys):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        plan = get_query_plan(
            SourceStarSchema(shop).table(FACT_ONLINE_SALES), capsys, "codegen"
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) < 8000


def test_unselected_fact_columns_are_pruned(shop, capsys):
    plan = get_query_plan(
        SourceStarSchema(shop).table(
            FACT_ONLINE_SALES, "customer_key", "transaction_price"
        ),
        capsys,
    )
    assert not re.search("Window|card_type|standard_cost|line_total", plan)


@pytest.mark.parametrize(
    "name",
    ["sales_star", "sales_cube", "top_products", "cost_timeline", "basket_pairs"],
)
def test_plans_have_no_nested_loop_joins_or_python_udfs(spark, shop, capsys, name):
    assert not re.search(
        "NestedLoop|Cartesian|Python",
        get_query_plan(JOBS[name](spark, shop.folder), capsys),
    )
