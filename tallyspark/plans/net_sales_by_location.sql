-- Net sales per store and day over the views Detail and Promotion.
-- Sales and discounts stand in one list; a product counts where the store sold it that day.
-- Amounts are parsed as plain numbers to decimal(18,2); anything else counts as NULL.
WITH entry AS (
  SELECT location_id, sales_date, product_code, true AS sale, CAST(total_amount AS STRING) AS amount FROM Detail
  UNION ALL
  SELECT location_id, sales_date, product_code, false, CAST(discount_amount AS STRING) FROM Promotion WHERE location_id IS NOT NULL
),
parsed AS (
  SELECT location_id, sales_date, product_code, sale,
         CASE WHEN amount RLIKE r'^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'
              THEN TRY_CAST(amount AS DECIMAL(18,2)) END AS amount
  FROM entry
),
product AS (
  SELECT location_id, sales_date, SUM(amount) FILTER (WHERE sale) AS gross, SUM(amount) FILTER (WHERE NOT sale) AS discount
  FROM parsed
  GROUP BY location_id, sales_date, product_code
  HAVING BOOL_OR(sale)
)
SELECT location_id, sales_date, SUM(gross) - COALESCE(SUM(discount), 0) AS net_sales_amount
FROM product
GROUP BY location_id, sales_date
ORDER BY location_id, sales_date
