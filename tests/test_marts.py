"""Tests for mart edge cases on handcrafted rows, and for mart publishing."""

from dataclasses import replace
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from feira import read_table
from feira.errors import CheckFailed, SchemaMismatch
from feira.plans import marts
from feira.plans.marts import releases
from feira.plans.marts.catalogue import (
    COUNT_MARTS,
    MARTS,
    sort_for_report,
    register_views,
)
from tests.support.compare import assert_results_equal, run_reference_query
from tests.support.running import get_file_mtimes
from tests.support.shops import day, make_paid_orders, write_shop


def test_item_payment_join_fans_out_in_sales_mart_but_not_in_true_totals(
    spark, tmp_path
):
    tables = make_paid_orders(("ana", day(0), 10.0))
    tables["order_items"] *= 3
    tables["order_payments"] = [
        {"order_id": "o0", "payment_value": 20.0, "payment_type": "voucher"},
        {"order_id": "o0", "payment_value": 10.0, "payment_type": "credit_card"},
    ]
    shop = write_shop(tmp_path, **tables)
    total_cols = [
        "total_itens_comprados",
        "faturamento_produtos",
        "valor_efetivamente_pago",
    ]
    fanout_row = (
        marts.sales_analytics(spark, shop)
        .select(*total_cols, "formas_pagamento")
        .first()
    )
    assert fanout_row == (6, 60, 90, "credit_card, voucher")
    assert marts.sales_mart_true_totals(spark, shop).select(*total_cols).first() == (
        3,
        30,
        30,
    )


def test_delivery_is_delayed_only_if_at_least_one_full_day_late(spark, tmp_path):
    delivery_times = [day(10, hours=23), day(11), day(8, hours=12), None]
    tables = make_paid_orders(*[("ana", day(0), 1.0)] * len(delivery_times))
    for order, delivered_at in zip(tables["orders_silver"], delivery_times):
        order.update(prazo_estimado_entrega=day(10), data_entrega_cliente=delivered_at)
    report_df = marts.delay_impact(spark, write_shop(tmp_path, **tables)).drop(
        "status_pedido"
    )
    assert dict(report_df.collect()) == {
        "No Prazo": 2,
        "Com Atraso": 1,
        "Sem informação de entrega / Retido": 1,
    }


def test_average_order_value_rounding_varies_by_mart(spark, tmp_path):
    shop = write_shop(
        tmp_path, **make_paid_orders(("ana", day(0), 0.10), ("ana", day(1), 0.15))
    )
    assert marts.cart_profile(spark, shop).first().ticket_medio_cliente == 0.12
    assert marts.cart_average(spark, shop).first().ticket_medio == Decimal("0.13")
    assert marts.recurring_customers(spark, shop).first().ticket_medio == Decimal(
        "0.13"
    )


def test_relocated_customer_is_reported_as_split_not_recurring(spark, tmp_path):
    tables = make_paid_orders(("ana", day(0), 1.0), ("ana", day(1), 1.0))
    tables["order_customers"][0]["customer_city"] = "recife"
    shop = write_shop(tmp_path, **tables)
    assert marts.recurring_customers(spark, shop).isEmpty()
    split_customer = marts.customers_split_by_place(spark, shop).first()
    assert split_customer == ("ana", 2, 2, 1, "Retornou uma vez", None, True)


def test_outliers_prioritize_price_over_freight_and_exclude_boundary_values(
    spark, tmp_path
):
    amounts = (
        [(0.1, 5.0)] * 10 + [(0.3, 5.0)] * 10 + [(0.6, 5.0), (9.0, 9.0), (None, 1.0)]
    )
    items = [{"order_id": "o", "price": p, "freight_value": f} for p, f in amounts]
    outliers_df = marts.item_outliers(spark, write_shop(tmp_path, order_items=items))
    assert dict(outliers_df.select("price", "motivo_outlier").collect()) == {
        9.0: "Preço Acima do Limite",
        None: "Frete Abaixo do Limite",
    }


def test_ties_at_cutoff_do_not_expand_top_percent_group(spark, tmp_path):
    spend = [40.0, 20.0, 20.0, 20.0]
    shop = write_shop(
        tmp_path,
        **make_paid_orders(*[(f"p{n}", day(0), v) for n, v in enumerate(spend)]),
    )
    (top_half,) = marts.revenue_concentration(
        spark, shop, top_percentages=[50]
    ).collect()
    assert top_half == ("Top 50%", 2, Decimal("60.00"))


def test_customer_recency_accepts_as_of_date(spark, tmp_path):
    shop = write_shop(tmp_path, **make_paid_orders(("ana", day(0, hours=1), 1.0)))
    assert (
        marts.customer_recency(spark, shop, as_of="2017-01-11").first().dias_de_recencia
        == 9
    )


def test_exported_ranking_is_globally_sorted_across_files(spark, shops, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    ranking_df = marts.freight_share_ranking(session, shops["usual"], tmp_path)
    files = sorted(tmp_path.rglob("*.parquet"))
    positions = [
        n for file in files for n in pq.read_table(file)["position"].to_pylist()
    ]
    assert len(files) > 1
    assert positions == list(range(1, ranking_df.count() + 1))


def test_reports_sort_null_percentages_first(spark, shops):
    report_df = sort_for_report(
        "freight_share", marts.freight_share(spark, shops["awkward"])
    )
    shares = [row.percentual_frete_proporcional for row in report_df.collect()]
    non_null_shares = sorted(
        (share for share in shares if share is not None), reverse=True
    )
    assert shares[0] is None
    assert shares[-len(non_null_shares) :] == non_null_shares


def test_marts_can_be_queried_as_views(spark, shops):
    session = spark.newSession()
    assert len(register_views(session, shops["awkward"])) == 14
    expected = run_reference_query("delay_impact", shops["awkward"])
    assert_results_equal(session.sql("SELECT * FROM delay_impact"), expected)


def inject_summary_fault(monkeypatch, fault_expr):
    """Patch the last count mart to overwrite ``total_pedidos`` with ``fault_expr``."""

    def basket_size_summary(spark, source, wide_counts):
        return marts.basket_size_summary(spark, source).withColumn(
            "total_pedidos", expr(fault_expr)
        )

    faulty_mart = replace(MARTS["basket_size_summary"], build=basket_size_summary)
    monkeypatch.setattr(releases, "COUNT_MARTS", (*COUNT_MARTS[:-1], faulty_mart))


def test_rebuilt_marts_are_published_atomically(spark, shops, tmp_path, monkeypatch):
    def read_published_mart():
        return read_table(spark, tmp_path / "marts/count_marts/delay_impact")

    marts.count_marts_rebuild(spark, shops["empty"], tmp_path)
    inject_summary_fault(monkeypatch, "bigint(total_pedidos)")
    with pytest.raises(SchemaMismatch, match="total_pedidos is bigint"):
        marts.count_marts_rebuild(spark, shops["awkward"], tmp_path)
    assert read_published_mart().isEmpty()

    monkeypatch.undo()
    mtimes_before = get_file_mtimes(tmp_path)
    marts.count_marts_rebuild(spark, shops["awkward"], tmp_path)
    new_paths = [
        path
        for path in get_file_mtimes(tmp_path).keys() - mtimes_before
        if path.suffix == ".parquet"
    ]
    assert {path.parts[-3] for path in new_paths} == {"basket_size_summary"}
    assert_results_equal(
        read_published_mart(), run_reference_query("delay_impact", shops["awkward"])
    )


def test_inconsistent_marts_are_not_published(spark, shops, tmp_path, monkeypatch):
    inject_summary_fault(monkeypatch, "total_pedidos + 1")
    with pytest.raises(CheckFailed, match="disagree"):
        marts.count_marts_rebuild(spark, shops["empty"], tmp_path)
    with pytest.raises(FileNotFoundError):
        read_table(spark, tmp_path / "marts/count_marts/delay_impact")


def test_wide_counts_are_stored_as_bigint(spark, shops, tmp_path):
    report_df = marts.count_marts_rebuild(
        spark, shops["awkward"], tmp_path, wide_counts=True
    )
    int32_report = run_reference_query("count_marts_rebuild", shops["awkward"]).rows
    assert sorted(report_df.collect()) == sorted(
        (*row[:3], False) for row in int32_report
    )
    for mart in COUNT_MARTS:
        dtypes = dict(
            read_table(spark, tmp_path / "marts/count_marts" / mart.name).dtypes
        )
        assert {dtypes[name] for name in mart.counts} == {"bigint"}
