"""Test jobs against hand-computed results on small synthetic datasets."""

from decimal import Decimal

import pytest
from pyspark.sql import Row

from feira.errors import CheckFailed
from feira.jobs import JOBS
from tests.support.compare import Result, assert_results_equal
from tests.support.running import side_by_side
from tests.support.shops import day, make_landing_records, make_paid_orders, write_shop


def rows(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


JANUARY = day(0, hours=9)
FEBRUARY = day(31, hours=9)

# Order a is delivered late and has two payments, b has a duplicate item and a price outlier,
# c references an unknown product, and d has no customer or payment.
SHOP_TABLES = {
    "orders_silver": rows(
        "order_id customer_id status_pedido data_compra data_entrega_cliente"
        " prazo_estimado_entrega",
        ("a", "c1", "delivered", JANUARY, day(5), day(3)),
        ("b", "c2", "delivered", FEBRUARY, day(33), day(40)),
        ("c", "c3", "canceled", day(31, hours=20)),
        ("d", None, "shipped", day(40)),
    ),
    "order_customers": rows(
        "customer_id customer_unique_id customer_state",
        ("c1", "ana", "SP"),
        ("c2", "ana", "SP"),
        ("c3", "bia", "RJ"),
        ("C3 ", "bia", "RJ"),
    ),
    "order_items": rows(
        "order_id order_item_id product_id seller_id price freight_value",
        ("a", 1, "p", "s1", 10, 1),
        ("a", 2, "q", "s1", 20, 1),
        *[("b", 1, "p", "s2", 10, 1)] * 2,
        ("b", 2, "p", "s2", 1000, 1),
        ("c", 1, "zz", "s1", 12.5, 1),
        ("d", 1, "p", "s1", 30),
    ),
    "order_payments": rows(
        "order_id payment_sequential payment_type payment_value",
        ("a", 1, "voucher", 12),
        ("a", 2, "credit_card", 20),
        ("b", 1, "credit_card", 1000),
        ("c", 1, "voucher", 14),
    ),
    "products_silver": rows(
        "product_id product_category_name product_weight_g",
        ("p", "toys", 100),
        ("q", "books"),
    ),
    "order_reviews": rows(
        "review_id order_id review_score updated_at",
        ("r1", "a", 5, day(6)),
        ("r1", "a", 1, day(7)),
        ("r2", "b", 4),
        ("r3", "c", 10),
    ),
    "orders_raw": rows(
        "change_id changed_at loaded_at order_id status_pedido data_compra data_entrega_cliente"
        " prazo_estimado_entrega",
        (1, day(1), day(1), "a", "shipped", str(JANUARY)),
        (
            2,
            day(34),
            day(34),
            "b",
            "delivered",
            str(FEBRUARY),
            str(day(33)),
            "2017-02-30 00:00:00",
        ),
    ),
}

SHOP_EXPECTED = {
    "basket_size_distribution": [
        (1, 2, Decimal("50.00")),
        (2, 1, Decimal("25.00")),
        (3, 1, Decimal("25.00")),
    ],
    "category_revenue_without_outliers": [
        ("toys", 4, 1, 1030.0, 30.0, 10.0),
        ("books", 1, 0, 20.0, 20.0, 20.0),
    ],
    "seller_outlier_share": [
        ("s1", 4, 3, 0, 0, 0.0, 16.25),
        ("s2", 3, 1, 1, 0, 1 / 3, 10.0),
    ],
    "monthly_seasonality": [("2017-01", 1, 60.0), ("2017-02", 2, 1032.5)],
    "orders_by_hour_state": [(9, "SP", 2), (20, "RJ", 1)],
    "order_multi_item": [
        ("a", "c1", "ana", "delivered", JANUARY, 2, 2, 30.0, 2.0, 32.0, True),
        ("b", "c2", "ana", "delivered", FEBRUARY, 3, 1, 1020.0, 3.0, 1000.0, True),
    ],
    "sales_mart_all_orders": [
        (
            "a",
            "delivered",
            "ana",
            "SP",
            *[True] * 3,
            4,
            60.0,
            4.0,
            64.0,
            "credit_card, voucher",
        ),
        (
            "b",
            "delivered",
            "ana",
            "SP",
            True,
            True,
            True,
            3,
            1020.0,
            3.0,
            3000.0,
            "credit_card",
        ),
        ("c", "canceled", "bia", "RJ", True, True, True, 1, 12.5, 1.0, 14.0, "voucher"),
        ("d", "shipped", None, None, False, True, False, 1, 30.0, None, None, None),
    ],
    "delay_review_scores": [
        ("Com Atraso", 1, 0, 1, 1, 1.0),
        ("No Prazo", 1, 0, 1, 0, 4.0),
        ("Sem informação de entrega / Retido", 1, 1, 0, 0, None),
    ],
    "dropped_orders_by_status": [("shipped", True, False, True, 1, 30.0, 0.0)],
    "stream_incomplete_orders": [("d", True, False, 1, 0, 0.0)],
    "fan_out_inflation": [
        ("2017-01", 1, 1, 30.0, 60.0, 32.0, 64.0),
        ("2017-02", 2, 1, 1032.5, 1032.5, 1014.0, 3014.0),
    ],
    "dedup_profile_diff": [
        (
            "order_items",
            "price",
            7,
            6,
            0,
            0,
            1092.5,
            1082.5,
            1092.5 / 7,
            1082.5 / 6,
            False,
        ),
        ("order_items", "freight_value", 7, 6, 1, 1, 6.0, 5.0, 1.0, 1.0, False),
        (
            "order_payments",
            "payment_value",
            4,
            4,
            0,
            0,
            1046.0,
            1046.0,
            261.5,
            261.5,
            True,
        ),
        ("order_reviews", "review_score", 4, 4, 0, 0, 20.0, 20.0, 5.0, 5.0, True),
        (
            "products_silver",
            "product_weight_g",
            2,
            2,
            1,
            1,
            100.0,
            100.0,
            100.0,
            100.0,
            True,
        ),
    ],
    "key_hygiene": [
        ("orders_silver", "order_id", 4, 0, 0, 0, 1, 1, 1, 0),
        ("order_items", "order_id", 7, 0, 0, 0, 1, 1, 1, 0),
        ("order_payments", "order_id", 4, 0, 0, 0, 1, 1, 1, 0),
        ("order_reviews", "order_id", 4, 0, 0, 0, 1, 1, 1, 0),
        ("orders_silver", "customer_id", 4, 1, 0, 0, 2, 2, 2, 0),
        ("order_customers", "customer_id", 4, 0, 1, 1, 2, 2, 2, 0),
        ("order_items", "product_id", 7, 0, 0, 0, 1, 1, 2, 0),
        ("products_silver", "product_id", 2, 0, 0, 0, 1, 1, 1, 0),
    ],
    "repeated_keys_report": [
        ("order_items", 7, 6, 6, 1, 0, 2),
        ("order_payments", 4, 4, 4, 0, 0, 1),
        ("order_reviews", 4, 4, 3, 1, 1, 2),
        ("order_customers", 4, 4, 3, 1, 1, 2),
    ],
    "rounding_cast_check": [
        ("order_items", "price", 7, 0, 0, 1092.5, 1092, 1, "rounded"),
        ("order_items", "freight_value", 7, 1, 1, 6.0, 6, 0, "identical"),
        ("order_payments", "payment_value", 4, 0, 0, 1046.0, 1046, 0, "identical"),
    ],
    "sales_mart_layer_diff": [("a", "shipped", "delivered", None, 4, 0, 2)],
    "raw_type_conformance": [
        ("data_compra", 2, 0, 2, 0, JANUARY, FEBRUARY, None, True),
        ("data_aprovacao_pagamento", 2, 2, 0, 0, None, None, None, True),
        ("data_envio_transportadora", 2, 2, 0, 0, None, None, None, True),
        ("data_entrega_cliente", 2, 1, 1, 0, day(33), day(33), None, True),
        (
            "prazo_estimado_entrega",
            2,
            1,
            0,
            1,
            None,
            None,
            "2017-02-30 00:00:00",
            False,
        ),
    ],
}

BUYER_TABLES = make_paid_orders(
    *[("ana", day(n), 10.0) for n in range(5)],
    ("bia", day(10), 100.0),
    ("bia", day(200), 1e17),
    ("caio", day(15), 5.0),
)

BUYER_EXPECTED = {
    "churn_backtest": [(True, True, 1, 1, 1.0), (False, False, 2, 1, 0.5)],
    "cohort_retention": [("2017-01", 0, 3, 3, 1.0), ("2017-01", 6, 1, 3, 1 / 3)],
    "rfm_scores": [
        ("ana", 196, 5, Decimal("50.00"), 1, 4, 2, "142"),
        ("bia", 0, 2, None, 4, 2, 4, "424"),
        ("caio", 185, 1, Decimal("5.00"), 2, 1, 1, "211"),
    ],
}

EXPORT_TABLES = {
    "landing_records": [
        *make_landing_records(
            "customers",
            "customer_id,a,b,c,d",
            'C1, U1 ,01310,"Rio, ""RJ""",rj',
            "c2,u2",
        ),
        *make_landing_records(
            "items", "O,1,P,S,,9.90,", "o,1,p,s,,ten,", "o,,p,s,,1,1", file=2
        ),
        *make_landing_records(
            "products", "P,Toys,2.5,2.7,3.5,-0.5,,7", "q,,2147483647.5,,,,,", file=3
        ),
        *make_landing_records(
            "reviews",
            'R,O,4,,"two\nlines",,,,2017-01-01 21:00:00-03:00',
            "r,o,1,,,,,,2017-01-01 23:00:00+00:00",
            "r,o,2,,,,,,2017-01-09 00:00:00",
            file=4,
        ),
    ]
}

EXPORT_EXPECTED = {
    "customers_csv_to_silver": [("c1", "u1", "01310", 'Rio, "RJ"', "rj")],
    "items_csv_to_silver": [("o", 1, "p", "s", None, 9.9, None)],
    "products_csv_to_silver": [("p", "Toys", 2, 3, 4, 0, None, 7)],
    "reviews_csv_to_silver": [
        ("r", "o", 4, None, "two\nlines", None, None, None, day(1))
    ],
}

FAULTY_TABLES = {
    "orders_silver": rows(
        "order_id status_pedido data_compra data_aprovacao_pagamento data_envio_transportadora"
        " data_entrega_cliente prazo_estimado_entrega",
        ("a", "shipped", day(10), None, day(1), None, day(9)),
        ("b", "Delivered ", day(1, hours=5), day(6), None, day(4), day(1)),
    ),
    "order_customers": [
        {"customer_id": f"c{number}", "customer_city": city}
        for number, city in enumerate(
            [
                *["Timișoara", "sao paulo"] * 2,
                "Timișoara",
                "sao  paulo",
                "São Paulo",
                None,
            ]
        )
    ],
    "order_items": rows(
        "order_id price", ("a", 1e17), ("b", 1e17), ("c", 10.0049996), ("d", 1.005)
    ),
    "order_payments": rows(
        "order_id payment_value", ("a", 5), ("c", 10), ("d", 1.02), ("e", None)
    ),
}

FAULTY_EXPECTED = {
    "order_timeline_check": [
        ("approved_before_bought", 0, 0.0, None),
        ("shipped_before_bought", 1, 0.5, "a"),
        ("delivered_before_bought", 0, 0.0, None),
        ("shipped_before_approved", 0, 0.0, None),
        ("delivered_before_approved", 1, 0.5, "b"),
        ("delivered_before_shipped", 0, 0.0, None),
        ("promised_before_bought", 1, 0.5, "a"),
        ("no_purchase_time", 0, 0.0, None),
        ("no_delivery_time", 0, 0.0, None),
        ("no_promised_date", 0, 0.0, None),
        ("status_not_delivered", 0, 0.0, None),
        ("status_misspelt", 1, 0.5, "b"),
    ],
    "label_spelling_variants": [
        ("customer_city", "timisoara", "Timișoara", 1, "Timișoara", 2),
        ("customer_city", "sao paulo", "sao  paulo", 1, "sao paulo", 2),
        ("customer_city", "sao paulo", "São Paulo", 1, "sao paulo", 2),
    ],
    "payment_reconciliation": [
        ("a", None, Decimal("5.00"), None, "underpaid"),
        ("b", None, None, None, "no_payments"),
        ("d", Decimal("1.01"), Decimal("1.02"), Decimal("0.01"), "overpaid"),
        ("e", None, Decimal("0.00"), Decimal("0.00"), "no_items"),
    ],
}

CASES = {
    job: (tables, expected)
    for tables, expected_by_job in (
        (SHOP_TABLES, SHOP_EXPECTED),
        (BUYER_TABLES, BUYER_EXPECTED),
        (EXPORT_TABLES, EXPORT_EXPECTED),
        (FAULTY_TABLES, FAULTY_EXPECTED),
    )
    for job, expected in expected_by_job.items()
}


@pytest.fixture(scope="module")
def result_of(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("worked")

    def run_job(job):
        return Result.of(JOBS[job](spark, write_shop(root / job, **CASES[job][0])))

    with side_by_side(
        request, test_job_gives_what_was_worked_out_by_hand, run_job
    ) as get_result:
        yield get_result


@pytest.mark.parametrize("job", CASES)
def test_job_gives_what_was_worked_out_by_hand(result_of, job):
    result = result_of(job=job)
    assert_results_equal(
        result, Result(result.dtypes, [Row(*row) for row in CASES[job][1]])
    )


def test_spend_overflow_blocks_publishing(spark, tmp_path):
    with pytest.raises(CheckFailed, match="too large"):
        JOBS["rfm_gold_build"](spark, write_shop(tmp_path, **BUYER_TABLES))


def test_overflowing_spend_still_ranks_highest(spark, tmp_path):
    shop = write_shop(tmp_path, **BUYER_TABLES)
    scaled_rows = (
        JOBS["rfm_scaled_features"](spark, shop).orderBy("z_monetary").collect()
    )
    assert [row.customer_unique_id for row in scaled_rows] == ["caio", "ana", "bia"]
    profiles = JOBS["segment_profiles"](spark, shop).orderBy("segment").collect()
    assert [row.mean_monetary for row in profiles] == pytest.approx([1e17, 50, 5])
    assert [row.revenue for row in profiles] == [None, 50, 5]
