-- The sales mart's totals once all rows have arrived.
-- Builds on: sales_analytics
SELECT id_pedido, id_unico_cliente, status_pedido, total_itens_comprados, faturamento_produtos,
       custo_frete, valor_efetivamente_pago
FROM sales_analytics
