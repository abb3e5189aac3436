-- One row with the limits 1.5 interquartile ranges beyond the quartiles of price and freight.
SELECT p[1] - 1.5 * (p[2] - p[1]) AS price_low,
       p[2] + 1.5 * (p[2] - p[1]) AS price_high,
       f[1] - 1.5 * (f[2] - f[1]) AS freight_low,
       f[2] + 1.5 * (f[2] - f[1]) AS freight_high
FROM (SELECT quantile_cont(price, [0.25, 0.75]) AS p,
             quantile_cont(freight_value, [0.25, 0.75]) AS f
      FROM order_items)
