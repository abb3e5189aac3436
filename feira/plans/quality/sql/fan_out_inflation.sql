-- Per month, the sales mart's totals beside the true ones.
-- Builds on: sales_analytics, sales_mart_true_totals
SELECT strftime(plain.data_compra, '%Y-%m') AS ano_mes,
       count(*) AS orders,
       count(*) FILTER (item_rows > 1 OR total_pagamentos > 1) AS inflated_orders,
       coalesce(sum(plain.faturamento_produtos), 0) AS true_revenue,
       coalesce(sum(paired.faturamento_produtos), 0) AS reported_revenue,
       coalesce(sum(plain.valor_efetivamente_pago), 0) AS true_paid,
       coalesce(sum(paired.valor_efetivamente_pago), 0) AS reported_paid
FROM sales_mart_true_totals plain
JOIN sales_analytics paired USING (id_pedido)
JOIN (SELECT order_id AS id_pedido, count(*) AS item_rows
      FROM order_items
      GROUP BY order_id) USING (id_pedido)
GROUP BY ALL
