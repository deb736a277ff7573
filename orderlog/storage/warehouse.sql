-- The name under which the audit trail knows the orders table.
CREATE VIEW IF NOT EXISTS {analytics}.orders AS SELECT * FROM {analytics}.order_headers;

CREATE OR REPLACE VIEW {analytics}.hourly_sales AS
SELECT timestampadd(HOUR, hour(order_ts), CAST(to_date(order_ts) AS timestamp_ntz)) AS hour,
       location_code, service_type, count(*) AS order_count,
       sum(subtotal) AS subtotal, sum(tax) AS tax, sum(tip) AS tip, sum(total) AS total,
       double(sum(total)) / count(*) AS avg_order_value
FROM {analytics}.order_headers
WHERE total IS NOT NULL
GROUP BY ALL
ORDER BY hour DESC;

CREATE OR REPLACE VIEW {analytics}.daily_sales AS
SELECT CAST(to_date(order_ts) AS timestamp_ntz) AS day, location_code, count(*) AS order_count,
       sum(total) AS total_revenue, double(sum(total)) / count(*) AS avg_order_value,
       sum(tip) AS total_tips, try_divide(double(sum(tip)), count(tip)) AS avg_tip
FROM {analytics}.order_headers
WHERE total IS NOT NULL
GROUP BY ALL
ORDER BY day DESC, location_code;

-- Lines and payments are reduced per order before a join, in case one order has very many.
CREATE OR REPLACE VIEW {analytics}.menu_performance AS
SELECT category, item_name, sum(lines) AS times_ordered, sum(units) AS total_quantity_sold,
       CAST(sum(charged) AS decimal(20,2)) AS total_revenue,
       double(sum(listed)) / sum(lines) AS avg_unit_price,
       double(sum(charged)) / sum(lines) AS avg_extended_price
FROM (SELECT order_id, category, item_name, count(*) AS lines, sum(qty) AS units,
             sum(unit_price) AS listed, sum(extended_price) AS charged
      FROM {analytics}.order_items GROUP BY ALL)
LEFT SEMI JOIN (SELECT order_id FROM {analytics}.order_headers WHERE total IS NOT NULL)
  USING (order_id)
GROUP BY ALL
ORDER BY total_revenue DESC;

CREATE OR REPLACE VIEW {analytics}.satisfaction_summary AS
SELECT CAST(to_date(created_ts) AS timestamp_ntz) AS day, count(*) AS feedback_count,
       avg(rating) AS avg_rating, avg(nps) AS avg_nps,
       100 * avg(int(rating >= 4)) AS satisfaction_rate,
       100 * avg(int(nps >= 9)) AS promoter_rate,
       100 * avg(int(nps <= 6)) AS detractor_rate
FROM {analytics}.feedback
WHERE rating IS NOT NULL AND nps IS NOT NULL
GROUP BY ALL
ORDER BY day DESC;

-- The same four as of their last refresh, read from the stored totals alone.
CREATE OR REPLACE VIEW {analytics}.stored_hourly_sales AS
SELECT hour, location_code, service_type, order_count,
       if(subtotal_count > 0, subtotal, NULL) AS subtotal, if(tax_count > 0, tax, NULL) AS tax,
       if(tip_count > 0, tip, NULL) AS tip, total, double(total) / order_count AS avg_order_value
FROM {analytics}.hourly_sales_totals
WHERE order_count > 0;

CREATE OR REPLACE VIEW {analytics}.stored_daily_sales AS
SELECT day, location_code, order_count, total_revenue,
       double(total_revenue) / order_count AS avg_order_value,
       if(total_tips_count > 0, total_tips, NULL) AS total_tips,
       try_divide(double(total_tips), total_tips_count) AS avg_tip
FROM {analytics}.daily_sales_totals
WHERE order_count > 0;

CREATE OR REPLACE VIEW {analytics}.stored_menu_performance AS
SELECT category, item_name, times_ordered, total_quantity_sold, total_revenue,
       double(unit_price_sum) / times_ordered AS avg_unit_price,
       double(total_revenue) / times_ordered AS avg_extended_price
FROM {analytics}.menu_performance_totals
WHERE times_ordered > 0;

CREATE OR REPLACE VIEW {analytics}.stored_satisfaction_summary AS
SELECT day, feedback_count,
       rating_sum / feedback_count AS avg_rating, nps_sum / feedback_count AS avg_nps,
       100 * satisfied / feedback_count AS satisfaction_rate,
       100 * promoters / feedback_count AS promoter_rate,
       100 * detractors / feedback_count AS detractor_rate
FROM {analytics}.satisfaction_totals
WHERE feedback_count > 0;

CREATE FUNCTION IF NOT EXISTS {analytics}.get_latest_offset() RETURNS bigint
RETURN SELECT coalesce(max(event_offset), 0) FROM {raw_data}.events_raw;

CREATE FUNCTION IF NOT EXISTS {analytics}.calculate_order_metrics(wanted string) RETURNS TABLE
RETURN SELECT lower(wanted) AS order_id, *
FROM (SELECT count(*) AS item_count, sum(qty) AS total_items,
             sum(extended_price) AS calculated_subtotal
      FROM {analytics}.order_items WHERE order_id = lower(wanted));

CREATE FUNCTION IF NOT EXISTS {analytics}.validate_data_consistency() RETURNS TABLE
RETURN SELECT check_name, if(found > 0, 'WARNING', 'OK') AS status,
              format_string('Found %d orders %s', found, problem) AS details
FROM (SELECT 'orders_without_items' AS check_name, 'without items' AS problem, count(*) AS found
      FROM {analytics}.order_headers
      LEFT JOIN (SELECT order_id, count(*) AS lines FROM {analytics}.order_items GROUP BY ALL)
        USING (order_id)
      WHERE lines IS NULL
      UNION ALL
      SELECT 'payment_amount_mismatches', 'where payment amount != order total',
             coalesce(sum(times), 0)
      FROM (SELECT order_id, amount, count(*) AS times FROM {analytics}.payments GROUP BY ALL)
      JOIN {analytics}.order_headers USING (order_id)
      WHERE abs(amount - total) > 0.01);
