"""Test approximate aggregates against their error bounds and models against held-out data."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from starloom.definitions import load_definition
from starloom.jobs import JOBS
from starloom.models import recommendations
from starloom.models.shipping import (
    predict_ship_lag,
    ship_lag_prediction,
    train_ship_lag_model,
)
from tests.shop import make_edge_case_shop, make_order_line, make_lookup_members, order
from tests.support import (
    collect_sorted_rows,
    run_sql,
    run_params_concurrently,
    sample_dir,
    write_sources,
)

# One date before all training cutoffs and one after.
ONLY_ORDER_DAYS = ("2023-12-30", "2024-08-01")

PURCHASES_SQL = """
    SELECT DISTINCT customer_id, product_id, product_subcategory_id, order_date < '2024-07-01' AS is_known
    FROM sales_order_detail JOIN sales_order_header USING (sales_order_id) JOIN product USING (product_id)
    WHERE online_order_flag AND order_qty > 0 AND customer_id IS NOT NULL
"""


@pytest.fixture(scope="module")
def measure(spark):
    """Return a function that runs a job on the sample tables and evaluates a single-row query on its `result`."""

    def evaluate_job(job, sql, scale="sf0.01"):
        return collect_sorted_rows(
            run_sql(
                sql,
                sample_dir(scale),
                result=JOBS[job](spark, sample_dir(scale)).toArrow(),
            )
        )[0]

    return evaluate_job


def test_approx_distinct_customers_is_within_five_percent(measure):
    sql = """
        WITH exact AS (
            SELECT ['month', 'territory', '', 'all'][1 + grouping(territory_id, order_month)] AS report_grain,
                   territory_id, order_month, count(*) AS orders, count(DISTINCT customer_id) AS buyers
            FROM (SELECT *, strftime(order_date, '%Y%m')::INTEGER AS order_month FROM sales_order_header)
            WHERE online_order_flag AND customer_id IS NOT NULL GROUP BY ROLLUP (territory_id, order_month)
        )
        SELECT bool_and(coalesce(orders = order_count AND abs(customer_estimate - buyers) <= 0.05 * buyers, false))
        FROM exact e FULL JOIN result r ON e.report_grain = r.report_grain
            AND e.territory_id IS NOT DISTINCT FROM r.territory_id AND e.order_month IS NOT DISTINCT FROM r.order_month
    """
    assert measure("approx_distinct_customers", sql) == (True,)


def test_approx_quantiles_are_observed_values_within_rank_error(measure):
    sql = f"""
        WITH orders AS (
            SELECT order_key, year(order_day) AS calendar_year, sales_territory_key, sum(line_revenue) AS value
            FROM ({load_definition("fact_lines")}) GROUP BY ALL
        ), checked AS (
            SELECT count(*) AS n, bool_or(value = estimate) AND n = order_count
                   AND min(value) = min_value AND max(value) = max_value
                   AND count_if(value < estimate) <= (q + 0.002) * n + 1
                   AND count_if(value <= estimate) >= (q - 0.002) * n - 1 AS holds
            FROM (SELECT *, unnest([0.5, 0.9, 0.99]) AS q, unnest([p50, p90, p99]) AS estimate FROM result) r
            JOIN orders o ON o.calendar_year = r.calendar_year
                AND o.sales_territory_key IS NOT DISTINCT FROM r.sales_territory_key
            GROUP BY r.calendar_year, r.sales_territory_key, q, order_count, min_value, max_value
        )
        SELECT bool_and(holds), sum(n) = 3 * (SELECT count(*) FROM orders) FROM checked
    """
    assert measure("approx_order_value_quantiles", sql) == (True, True)


def test_approx_hot_keys_reports_all_hot_keys_and_no_infrequent_keys(measure):
    sql = """
        WITH keys(column_name, key_value) AS (
            SELECT 'product_id', product_id FROM sales_order_detail
            UNION ALL SELECT 'customer_id', customer_id FROM sales_order_header WHERE customer_id IS NOT NULL
        ), exact AS (
            SELECT *, count(*) AS n, sum(count(*)) OVER (PARTITION BY column_name) AS total
            FROM keys GROUP BY column_name, key_value
        )
        SELECT count(total_rows) > 0, bool_and(if(
            total_rows IS NULL,
            n < 0.005 * total,
            n >= 0.004 * total AND abs(estimated_rows - n) <= 0.001 * total AND total_rows = total
        ))
        FROM exact LEFT JOIN result USING (column_name, key_value)
    """
    assert measure("approx_hot_keys", sql) == (True, True)


def test_copurchase_ranks_satisfy_pagerank_equations(measure):
    sql = f"""
        WITH items AS ({load_definition("online_baskets")}),
        flows AS (
            SELECT b.item AS product_id, count(DISTINCT a.item) AS partners, count(*) AS weight,
                   sum(rank_score / total_weight) AS inflow, count(*) OVER () AS n
            FROM items a JOIN items b ON a.basket = b.basket AND a.item != b.item
            LEFT JOIN result ON product_id = a.item GROUP BY b.item
        )
        SELECT bool_and(coalesce(partners = partner_count AND weight = total_weight, false)),
               max(abs((0.15 / n + 0.85 * inflow) / rank_score - 1)) < 0.00015
        FROM flows FULL JOIN result USING (product_id)
    """
    assert measure("product_copurchase_rank", sql) == (True, True)


def test_subcategory_prediction_meets_accuracy_threshold(measure):
    sql = "SELECT avg((predicted_key = actual_key)::INTEGER), bool_and(confidence BETWEEN 0 AND 1) FROM result"
    accuracy, confidence_in_range = measure("subcategory_prediction", sql)
    assert accuracy >= 0.8 and confidence_in_range


def test_ship_lag_prediction_beats_median_baseline(measure):
    sql = """
        SELECT avg(abs(actual_days - predicted_days)) / avg(abs(actual_days - (
            SELECT median(ship_date::DATE - order_date::DATE) FROM sales_order_header
            WHERE online_order_flag AND order_date < '2024-01-01' AND ship_date < '2024-01-01'
        ))) FROM result
    """
    assert measure("ship_lag_prediction", sql)[0] <= 0.5


def test_ship_lag_model_fits_high_cardinality_features(spark, tmp_path):
    feature_exprs = (
        "1L as ship_method_id",
        "id as territory_id",
        "timestamp_ntz '2023-05-01' as order_date",
    )
    training_df = spark.range(5000).selectExpr(
        *feature_exprs, "int(id % 2 * 10) as actual_days"
    )
    train_ship_lag_model(training_df).save(str(tmp_path / "model"))
    assert (
        predict_ship_lag(training_df, str(tmp_path / "model"))
        .where("abs(predicted_days - actual_days) > 1")
        .isEmpty()
    )


@pytest.mark.parametrize("oldest", ["2022-01-10", "2017-01-02"])
def test_oldest_training_week_affects_forecast(spark, make_sources, oldest):
    def forecast_total_units(oldest_week_units):
        headers = [order(1, order_date=oldest), order(2, order_date="2023-12-25")]
        sources = make_sources(
            sales_order_header=headers,
            sales_order_detail=[
                make_order_line(1, 1, order_qty=oldest_week_units),
                recent_line,
            ],
        )
        return sum(
            row[-1]
            for row in collect_sorted_rows(
                JOBS["demand_forecast"](spark, sources.folder)
            )
        )

    recent_line = make_order_line(2, 2, order_qty=500)
    assert forecast_total_units(1) != pytest.approx(forecast_total_units(100))


@pytest.mark.parametrize(("scale", "most_error"), [("sf0.01", 0.9), ("sf0.1", 0.75)])
def test_demand_forecast_beats_prior_year_mean_baseline(measure, scale, most_error):
    sql = f"""
        WITH weeks AS (
            SELECT actual_units, forecast_units,
                   coalesce(sum(quantity) FILTER (order_day BETWEEN week_start AND week_start + 6), 0) AS sold,
                   sum(quantity) FILTER (DATE '2024-01-01' - order_day BETWEEN 1 AND 364) / 52 AS baseline
            FROM ({load_definition("fact_lines")}) LEFT JOIN ({load_definition("dim_product")}) p USING (product_key)
            JOIN result r ON r.category_key IS NOT DISTINCT FROM p.category_key
            WHERE quantity > 0 GROUP BY r.category_key, week_start, actual_units, forecast_units
        )
        SELECT count(*) % 52, bool_and(sold = actual_units), sum(abs(sold - forecast_units)) / sum(abs(sold - baseline))
        FROM weeks
    """
    remainder_weeks, actuals_match, relative_error = measure(
        "demand_forecast", sql, scale
    )
    assert remainder_weeks == 0 and actuals_match and relative_error <= most_error


def test_repeat_purchase_prediction_meets_auc_threshold(measure):
    sql = """
        WITH ranked AS (
            SELECT ordered_again, rank() OVER (ORDER BY repeat_probability)
                   + (count(*) OVER (PARTITION BY repeat_probability) - 1) / 2 AS midrank
            FROM result
        )
        SELECT (avg(midrank) FILTER (ordered_again) - (count_if(ordered_again) + 1) / 2) / count_if(NOT ordered_again)
        FROM ranked
    """
    assert measure("repeat_purchase_prediction", sql)[0] >= 0.8


def test_segments_explain_most_of_the_variance(measure):
    sql = """
        WITH points AS (
            SELECT segment_id, unnest([1, 2, 3]) AS axis,
                   unnest([ln(1 + recency_days), ln(1 + order_count), ln(1 + greatest(revenue, 0))]) AS x
            FROM result
        ), distances AS (
            SELECT *, (x - avg(x) OVER (PARTITION BY axis, segment_id)) / stddev_pop(x) OVER (PARTITION BY axis) AS d
            FROM points
        )
        SELECT list(DISTINCT segment_id ORDER BY segment_id), avg(d * d) FROM distances
    """
    segment_ids, unexplained_variance = measure("customer_segments", sql)
    assert segment_ids == [1, 2, 3, 4, 5] and unexplained_variance <= 0.45


def test_recommendation_hit_rate_beats_best_seller_baseline(measure):
    sql = f"""
        WITH purchases AS ({PURCHASES_SQL}),
        known AS (FROM purchases WHERE is_known),
        later AS (FROM purchases WHERE NOT is_known),
        buyers AS (SELECT product_id, count(*) AS n FROM known GROUP BY 1),
        chart AS (SELECT list(product_id ORDER BY n DESC, product_id) FROM buyers),
        owners AS (SELECT customer_id, list(product_id) AS owned, (FROM chart) AS ranking FROM known GROUP BY 1),
        best_sellers AS (
            SELECT customer_id, unnest([p FOR p IN ranking IF p NOT IN owned][:10]) AS product_id FROM owners
        )
        SELECT (SELECT count(DISTINCT customer_id) FROM result JOIN later USING (customer_id, product_id)),
               (SELECT count(DISTINCT customer_id) FROM best_sellers JOIN later USING (customer_id, product_id))
    """
    hits, best_seller_hits = measure("product_recommendations", sql)
    assert hits > best_seller_hits


def test_recommendations_match_brute_force_scoring(spark, shop):
    purchases = [
        row[:3]
        for row in collect_sorted_rows(run_sql(PURCHASES_SQL, shop.folder))
        if row[3]
    ]
    buyer_counts = Counter(row[1:] for row in purchases)
    subcategory_counts = Counter(row[2] for row in purchases)
    actual = defaultdict(list)
    for customer, rank, product, score in collect_sorted_rows(
        recommendations.product_recommendations(spark, shop.folder)
    ):
        actual[customer].append((rank, product, score))
    for customer in {row[0] for row in purchases}:
        purchased = dict(row[1:] for row in purchases if row[0] == customer)
        customer_subcategory_counts = Counter(purchased.values())
        scores = {
            product: n
            * (
                1
                + customer_subcategory_counts[subcategory]
                / (
                    recommendations.PRIOR_PURCHASES
                    * subcategory_counts[subcategory]
                    / len(purchases)
                )
            )
            for (product, subcategory), n in buyer_counts.items()
            if product not in purchased
        }
        top_products = sorted(scores, key=lambda product: (-scores[product], product))[
            :10
        ]
        assert actual[customer] == [
            (rank, product, scores[product])
            for rank, product in enumerate(top_products, start=1)
        ]


def test_subcategory_prediction_ignores_case_whitespace_and_non_training_labels(
    spark, make_sources
):
    training_rows = [
        ("Große Tent", 11, "2020-01-01"),
        ("Pan", 12, "2020-01-01"),
        ("Pot", 12, "2020-01-01"),
    ]
    scoring_rows = [
        ("große", 13, "2024-01-01"),
        ("\u3000GROSSE\t", None, "2020-01-01"),
        (None, 77, "2020-01-01"),
    ]
    columns = ("product_id", "product_name", "product_subcategory_id", "modified_date")
    products = [
        dict(zip(columns, (product_id, *row)))
        for product_id, row in enumerate(training_rows + scoring_rows)
    ]
    sources = make_sources(product=products, lookup_member=make_lookup_members())
    lowercase_row, uppercase_row, null_name_row = collect_sorted_rows(
        JOBS["subcategory_prediction"](spark, sources.folder)
    )
    assert (lowercase_row[:3], uppercase_row[:3], null_name_row[:3]) == (
        (3, 13, 11),
        (4, None, 11),
        (5, None, 12),
    )
    assert lowercase_row[3] == pytest.approx(uppercase_row[3])


@pytest.mark.parametrize(
    ("job", "cutoff", "outcome"),
    [
        ("demand_forecast", "2024-01-01", "actual_units"),
        ("repeat_purchase_prediction", "2024-07-01", "ordered_again"),
    ],
)
def test_orders_after_cutoff_do_not_leak_into_predictions(
    spark, shop, make_sources, job, cutoff, outcome
):
    tables = make_edge_case_shop()
    tables["sales_order_header"] = [
        row for row in tables["sales_order_header"] if str(row["order_date"]) < cutoff
    ]
    pre_cutoff_predictions = collect_sorted_rows(
        JOBS[job](spark, make_sources(**tables).folder).drop(outcome)
    )
    full_data_predictions = collect_sorted_rows(
        JOBS[job](spark, shop.folder).drop(outcome)
    )
    assert pre_cutoff_predictions and pre_cutoff_predictions == [
        (*row[:-1], pytest.approx(row[-1])) for row in full_data_predictions
    ]


def test_saved_ship_lag_model_scores_unshipped_orders_and_unseen_categories(
    spark, shop, tmp_path
):
    model_dir = str(tmp_path / "model")
    predictions_df = ship_lag_prediction(spark, shop.folder, model_dir).drop(
        "actual_days"
    )
    orders_df = (
        shop.online_orders()
        .where("order_date >= '2024-01-01'")
        .drop("ship_date", "modified_date")
    )
    assert collect_sorted_rows(
        predict_ship_lag(orders_df, model_dir).select(*predictions_df.columns)
    ) == collect_sorted_rows(predictions_df)
    unseen_category_df = predict_ship_lag(
        orders_df.withColumn("ship_method_id", lit(-1)), model_dir
    )
    assert all(
        math.isfinite(days)
        for (days,) in collect_sorted_rows(unseen_category_df.select("predicted_days"))
    )


@pytest.fixture(scope="module")
def on_next_to_nothing(request, spark, tmp_path_factory):
    source_dirs = {None: write_sources(tmp_path_factory.mktemp("empty"), {})}
    for order_date in ONLY_ORDER_DAYS:
        tables = {
            "sales_order_header": [
                order(1, customer_id=1, order_date=order_date, ship_date=order_date)
            ],
            "sales_order_detail": [
                make_order_line(1, 1),
                make_order_line(2, 1, product_id=2),
            ],
            "product": [{"product_id": 1, "modified_date": order_date}],
        }
        source_dirs[order_date] = write_sources(
            tmp_path_factory.mktemp("one-order"), tables
        )
    return run_params_concurrently(
        request, lambda job, order_date: JOBS[job](spark, source_dirs[order_date])
    )
