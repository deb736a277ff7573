SELECT check_name, if(count(row_id) > 0, 'WARNING', 'OK') AS status,
       printf('Found %d orders %s', count(row_id), problem) AS details
FROM (VALUES ('orders_without_items', 'without items'),
             ('payment_amount_mismatches', 'where payment amount != order total')
     ) checks(check_name, problem)
LEFT JOIN {{violations}} USING (check_name)
GROUP BY check_name, problem
