SELECT check_name, count(row_id) AS count, 0::BIGINT AS expected, count(row_id) = 0 AS passed
FROM unnest(['orphaned_order_items', 'payment_amount_mismatches', 'negative_amounts']) checks(check_name)
LEFT JOIN {{violations}} USING (check_name)
GROUP BY check_name
