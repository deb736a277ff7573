SELECT order_id, count(*) FILTER (extended_price <> unit_price * qty) AS mispriced_lines,
       coalesce(sum(unit_price * qty), 0)::DECIMAL(20, 2) AS expected_subtotal,
       round(expected_subtotal * 0.13, 2)::DECIMAL(20, 2) AS expected_tax,
       (expected_subtotal + expected_tax + coalesce(tip, 0))::DECIMAL(20, 2) AS expected_total,
       subtotal IS NOT DISTINCT FROM expected_subtotal AS subtotal_ok,
       tax IS NOT DISTINCT FROM expected_tax AS tax_ok,
       total = expected_total AS total_ok
FROM order_headers LEFT JOIN order_items USING (order_id)
WHERE total IS NOT NULL
GROUP BY order_id, subtotal, tax, tip, total
