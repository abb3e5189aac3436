-- Mean, quartiles and range of the products' mean prices.
SELECT avg(price) AS media,
       quantile_cont(price, 0.5) AS mediana,
       quantile_cont(price, 0.25) AS q1,
       quantile_cont(price, 0.75) AS q3,
       min(price) AS minimo,
       max(price) AS maximo
FROM (SELECT avg(price) AS price FROM order_items GROUP BY product_id)
