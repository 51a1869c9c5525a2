WITH parsed AS (
  SELECT line_id, ship_list_pk, list_header_id, ship_id, address1, address2, city, state,
         sales_rep_id, sales_rep_id_2, item_id, old_item_id, item_UPC, old_item_UPC,
         item_category, customer_id, postal_code,
         CASE WHEN regexp_full_match(trim(visit_date), '\d{4}-\d{1,2}-\d{1,2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?|T\d{2}:\d{2}:\d{2})') THEN try_strptime(regexp_replace(replace(trim(visit_date), 'T', ' '), '\.\d+$', ''), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(trim(visit_date), '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(trim(visit_date), '%m/%d/%Y %H:%M') WHEN regexp_full_match(trim(visit_date), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(trim(visit_date), '%m/%d/%Y') END AS visit_date,
         CASE WHEN regexp_full_match(trim(prev_visit_date), '\d{4}-\d{1,2}-\d{1,2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?|T\d{2}:\d{2}:\d{2})') THEN try_strptime(regexp_replace(replace(trim(prev_visit_date), 'T', ' '), '\.\d+$', ''), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(trim(prev_visit_date), '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(trim(prev_visit_date), '%m/%d/%Y %H:%M') WHEN regexp_full_match(trim(prev_visit_date), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(trim(prev_visit_date), '%m/%d/%Y') END AS prev_visit_date,
         CASE WHEN regexp_full_match(trim(prev_item_move_date), '\d{4}-\d{1,2}-\d{1,2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?|T\d{2}:\d{2}:\d{2})') THEN try_strptime(regexp_replace(replace(trim(prev_item_move_date), 'T', ' '), '\.\d+$', ''), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(trim(prev_item_move_date), '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(trim(prev_item_move_date), '%m/%d/%Y %H:%M') WHEN regexp_full_match(trim(prev_item_move_date), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(trim(prev_item_move_date), '%m/%d/%Y') END AS prev_item_move_date,
         CASE WHEN regexp_full_match(trim(last_edit_date), '\d{4}-\d{1,2}-\d{1,2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?|T\d{2}:\d{2}:\d{2})') THEN try_strptime(regexp_replace(replace(trim(last_edit_date), 'T', ' '), '\.\d+$', ''), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(trim(last_edit_date), '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(trim(last_edit_date), '%m/%d/%Y %H:%M') WHEN regexp_full_match(trim(last_edit_date), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(trim(last_edit_date), '%m/%d/%Y') END AS last_edit_date,
         CASE WHEN regexp_full_match(trim(creation_date), '\d{4}-\d{1,2}-\d{1,2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?|T\d{2}:\d{2}:\d{2})') THEN try_strptime(regexp_replace(replace(trim(creation_date), 'T', ' '), '\.\d+$', ''), '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(trim(creation_date), '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(trim(creation_date), '%m/%d/%Y %H:%M') WHEN regexp_full_match(trim(creation_date), '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(trim(creation_date), '%m/%d/%Y') END AS creation_date,
         CASE WHEN lower(CAST(qty_POG_limit AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE qty_POG_limit END AS qty_POG_limit,
         CASE WHEN lower(CAST(unit_price AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE unit_price END AS unit_price,
         CASE WHEN lower(CAST(qty_start_inventory AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE qty_start_inventory END AS qty_start_inventory,
         CASE WHEN lower(CAST(qty_delivery AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE qty_delivery END AS qty_delivery,
         CASE WHEN lower(CAST(qty_end_inventory AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE qty_end_inventory END AS qty_end_inventory,
         CASE WHEN lower(CAST(qty_shrink AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE qty_shrink END AS qty_shrink,
         CASE WHEN lower(CAST(shrink_value AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE shrink_value END AS shrink_value,
         CASE WHEN lower(CAST(qty_out AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE qty_out END AS qty_out,
         CASE WHEN lower(CAST(shrink_value_out AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE shrink_value_out END AS shrink_value_out,
         CASE WHEN lower(CAST(qty_shrink_ex_del AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE qty_shrink_ex_del END AS qty_shrink_ex_del,
         CASE WHEN lower(CAST(shrink_value_ex_del AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE shrink_value_ex_del END AS shrink_value_ex_del,
         CASE WHEN lower(CAST(shrink_to_sales_value_pct AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE shrink_to_sales_value_pct END AS shrink_to_sales_value_pct
  FROM visit_lines
),
clean AS (
  SELECT *, date_diff('second', TIMESTAMP '1970-01-01 00:00:00', visit_date) AS visit_date_int, date_diff('second', TIMESTAMP '1970-01-01 00:00:00', prev_visit_date) AS prev_visit_date_int, date_diff('second', TIMESTAMP '1970-01-01 00:00:00', prev_item_move_date) AS prev_item_move_date_int, date_diff('second', TIMESTAMP '1970-01-01 00:00:00', last_edit_date) AS last_edit_date_int, date_diff('second', TIMESTAMP '1970-01-01 00:00:00', creation_date) AS creation_date_int,
         CASE WHEN regexp_full_match(substr(postal_code, 1, 5), '[0-9]{5}') THEN CAST(substr(postal_code, 1, 5) AS INTEGER) END AS zip_code,
         qty_shrink / nullif(floor(date_diff('second', prev_visit_date, visit_date) / 86400), 0) AS qty_shrink_per_day,
         shrink_value / nullif(floor(date_diff('second', prev_visit_date, visit_date) / 86400), 0) AS shrink_value_per_day
  FROM parsed
),
cleaned AS (SELECT * FROM clean WHERE line_id IS NOT NULL AND ship_list_pk IS NOT NULL AND list_header_id IS NOT NULL AND ship_id IS NOT NULL AND address1 IS NOT NULL AND address2 IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND sales_rep_id IS NOT NULL AND sales_rep_id_2 IS NOT NULL AND item_id IS NOT NULL AND old_item_id IS NOT NULL AND item_UPC IS NOT NULL AND old_item_UPC IS NOT NULL AND visit_date IS NOT NULL AND prev_visit_date IS NOT NULL AND prev_item_move_date IS NOT NULL AND last_edit_date IS NOT NULL AND creation_date IS NOT NULL AND qty_POG_limit IS NOT NULL AND unit_price IS NOT NULL AND qty_start_inventory IS NOT NULL AND qty_delivery IS NOT NULL AND qty_end_inventory IS NOT NULL AND qty_shrink IS NOT NULL AND shrink_value IS NOT NULL AND qty_out IS NOT NULL AND shrink_value_out IS NOT NULL AND qty_shrink_ex_del IS NOT NULL AND shrink_value_ex_del IS NOT NULL AND shrink_to_sales_value_pct IS NOT NULL AND zip_code IS NOT NULL AND qty_shrink_per_day IS NOT NULL AND shrink_value_per_day IS NOT NULL),
store_means AS (
  SELECT address1, item_category, visit_date, avg(qty_shrink_per_day) AS q, avg(shrink_value_per_day) AS s FROM cleaned GROUP BY 1, 2, 3
),
store_lags AS (
  SELECT address1, item_category, visit_date,
         lag(q, 1) OVER w AS qty_shrink_per_day_lag1_by_cat, lag(s, 1) OVER w AS shrink_value_per_day_lag1_by_cat,
         lag(q, 2) OVER w AS qty_shrink_per_day_lag2_by_cat, lag(s, 2) OVER w AS shrink_value_per_day_lag2_by_cat
  FROM store_means WINDOW w AS (PARTITION BY address1, item_category ORDER BY visit_date)
),
lagged AS (
  SELECT c.*, l.qty_shrink_per_day_lag1_by_cat, l.shrink_value_per_day_lag1_by_cat,
         l.qty_shrink_per_day_lag2_by_cat, l.shrink_value_per_day_lag2_by_cat
  FROM cleaned c JOIN store_lags l ON c.address1 = l.address1 AND c.item_category IS NOT DISTINCT FROM l.item_category AND c.visit_date = l.visit_date
  WHERE l.qty_shrink_per_day_lag1_by_cat IS NOT NULL AND l.shrink_value_per_day_lag1_by_cat IS NOT NULL
    AND l.qty_shrink_per_day_lag2_by_cat IS NOT NULL AND l.shrink_value_per_day_lag2_by_cat IS NOT NULL
),
lag_enriched AS (
  SELECT c.*, f.POP2010, f.LAPOP1_10, f.FD_ratio, u.unemp_rate, nullif(d.dens_sq_mile, 0) AS dens_sq_mile
  FROM lagged c
  JOIN food_access f ON c.zip_code = f.zip_code
  JOIN unemployment u ON c.zip_code = u.zip
  JOIN pop_density d ON c.zip_code = d.zcta
  WHERE f.POP2010 IS NOT NULL AND f.LAPOP1_10 IS NOT NULL AND f.FD_ratio IS NOT NULL
    AND u.unemp_rate IS NOT NULL AND nullif(d.dens_sq_mile, 0) IS NOT NULL
    AND NOT lower(CAST(f.POP2010 AS VARCHAR)) IN ('nan', '-nan') AND NOT lower(CAST(f.LAPOP1_10 AS VARCHAR)) IN ('nan', '-nan') AND NOT lower(CAST(f.FD_ratio AS VARCHAR)) IN ('nan', '-nan')
    AND NOT lower(CAST(u.unemp_rate AS VARCHAR)) IN ('nan', '-nan') AND NOT lower(CAST(d.dens_sq_mile AS VARCHAR)) IN ('nan', '-nan')
),
ordered AS (
  SELECT qty_shrink_per_day AS y, qty_shrink_per_day_lag1_by_cat AS l1, qty_shrink_per_day_lag2_by_cat AS l2,
         row_number() OVER (ORDER BY visit_date, line_id, last_edit_date) AS r, count(*) OVER () AS n
  FROM lag_enriched
),
folded AS (
  SELECT *, CAST(1 + CASE WHEN r <= (n % 10) * (n // 10 + 1) THEN (r - 1) // (n // 10 + 1)
                       ELSE (n % 10) + (r - 1 - (n % 10) * (n // 10 + 1)) // (n // 10) END AS INTEGER) AS fold
  FROM ordered
),
fs AS (
  SELECT fold, count(*) AS c, sum(y) AS sy, sum(l1) AS s1, sum(l2) AS s2, sum(l1 * l1) AS s11, sum(l2 * l2) AS s22,
         sum(l1 * l2) AS s12, sum(l1 * y) AS s1y, sum(l2 * y) AS s2y FROM folded GROUP BY fold
),
tot AS (SELECT sum(c) AS c, sum(sy) AS sy, sum(s1) AS s1, sum(s2) AS s2, sum(s11) AS s11, sum(s22) AS s22,
               sum(s12) AS s12, sum(s1y) AS s1y, sum(s2y) AS s2y FROM fs),
tr AS (
  SELECT f.fold, t.c - f.c AS c, (t.sy - f.sy) / (t.c - f.c) AS my, (t.s1 - f.s1) / (t.c - f.c) AS m1,
         (t.s2 - f.s2) / (t.c - f.c) AS m2,
         (t.s11 - f.s11) / (t.c - f.c) - ((t.s1 - f.s1) / (t.c - f.c)) ^ 2 AS v11,
         (t.s22 - f.s22) / (t.c - f.c) - ((t.s2 - f.s2) / (t.c - f.c)) ^ 2 AS v22,
         (t.s12 - f.s12) / (t.c - f.c) - (t.s1 - f.s1) * (t.s2 - f.s2) / (t.c - f.c) ^ 2 AS v12,
         (t.s1y - f.s1y) / (t.c - f.c) - (t.s1 - f.s1) * (t.sy - f.sy) / (t.c - f.c) ^ 2 AS v1y,
         (t.s2y - f.s2y) / (t.c - f.c) - (t.s2 - f.s2) * (t.sy - f.sy) / (t.c - f.c) ^ 2 AS v2y
  FROM fs f, tot t
),
models AS (
  SELECT fold, my, (v22 * v1y - v12 * v2y) / (v11 * v22 - v12 * v12) AS b1,
         (v11 * v2y - v12 * v1y) / (v11 * v22 - v12 * v12) AS b2, m1, m2 FROM tr
),
scores AS (
  SELECT f.fold, -avg(abs(m.my - f.y)) AS mean_s,
         -avg(abs(m.my - m.b1 * m.m1 - m.b2 * m.m2 + m.b1 * f.l1 + m.b2 * f.l2 - f.y)) AS ols_s
  FROM folded f JOIN models m USING (fold) GROUP BY f.fold
),
long AS (SELECT 'mean' AS model, fold, mean_s AS score FROM scores UNION ALL SELECT 'ols', fold, ols_s FROM scores)
SELECT model, fold, score, avg(score) OVER (PARTITION BY model) AS mean_score,
       stddev_pop(score) OVER (PARTITION BY model) AS sd_score FROM long
