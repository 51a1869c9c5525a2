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
rows AS (
  SELECT c.shrink_value_per_day, f.POP2010, f.LAPOP1_10, f.FD_ratio, u.unemp_rate,
         nullif(d.dens_sq_mile, 0) AS dens_sq_mile, k.violent_per_1k, k.property_per_1k
  FROM cleaned c
  LEFT JOIN (SELECT zip_code, CASE WHEN lower(CAST(POP2010 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE POP2010 END AS POP2010, CASE WHEN lower(CAST(LAPOP1_10 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE LAPOP1_10 END AS LAPOP1_10, CASE WHEN lower(CAST(FD_ratio AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE FD_ratio END AS FD_ratio FROM food_access) f ON c.zip_code = f.zip_code
  LEFT JOIN (SELECT zip, CASE WHEN lower(CAST(unemp_rate AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE unemp_rate END AS unemp_rate FROM unemployment) u ON c.zip_code = u.zip
  LEFT JOIN (SELECT zcta, CASE WHEN lower(CAST(dens_sq_mile AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE dens_sq_mile END AS dens_sq_mile FROM pop_density) d ON c.zip_code = d.zcta
  LEFT JOIN (SELECT state AS st, city AS ct, CASE WHEN lower(CAST(violent_per_1k AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE violent_per_1k END AS violent_per_1k, CASE WHEN lower(CAST(property_per_1k AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE property_per_1k END AS property_per_1k FROM crime_rates) k
    ON c.state = k.st AND c.city = k.ct
)
SELECT 'POP2010' AS measure, count(POP2010) / count(*) AS coverage, CAST(count(CASE WHEN POP2010 IS NOT NULL AND shrink_value_per_day IS NOT NULL THEN 1 END) AS BIGINT) AS n_pairs, CASE WHEN count(CASE WHEN POP2010 IS NOT NULL AND shrink_value_per_day IS NOT NULL THEN 1 END) >= 2 AND NOT lower(CAST(corr(POP2010, shrink_value_per_day) AS VARCHAR)) IN ('nan', '-nan') THEN corr(POP2010, shrink_value_per_day) END AS corr FROM rows
UNION ALL
SELECT 'LAPOP1_10' AS measure, count(LAPOP1_10) / count(*) AS coverage, CAST(count(CASE WHEN LAPOP1_10 IS NOT NULL AND shrink_value_per_day IS NOT NULL THEN 1 END) AS BIGINT) AS n_pairs, CASE WHEN count(CASE WHEN LAPOP1_10 IS NOT NULL AND shrink_value_per_day IS NOT NULL THEN 1 END) >= 2 AND NOT lower(CAST(corr(LAPOP1_10, shrink_value_per_day) AS VARCHAR)) IN ('nan', '-nan') THEN corr(LAPOP1_10, shrink_value_per_day) END AS corr FROM rows
UNION ALL
SELECT 'FD_ratio' AS measure, count(FD_ratio) / count(*) AS coverage, CAST(count(CASE WHEN FD_ratio IS NOT NULL AND shrink_value_per_day IS NOT NULL THEN 1 END) AS BIGINT) AS n_pairs, CASE WHEN count(CASE WHEN FD_ratio IS NOT NULL AND shrink_value_per_day IS NOT NULL THEN 1 END) >= 2 AND NOT lower(CAST(corr(FD_ratio, shrink_value_per_day) AS VARCHAR)) IN ('nan', '-nan') THEN corr(FD_ratio, shrink_value_per_day) END AS corr FROM rows
UNION ALL
SELECT 'unemp_rate' AS measure, count(unemp_rate) / count(*) AS coverage, CAST(count(CASE WHEN unemp_rate IS NOT NULL AND shrink_value_per_day IS NOT NULL THEN 1 END) AS BIGINT) AS n_pairs, CASE WHEN count(CASE WHEN unemp_rate IS NOT NULL AND shrink_value_per_day IS NOT NULL THEN 1 END) >= 2 AND NOT lower(CAST(corr(unemp_rate, shrink_value_per_day) AS VARCHAR)) IN ('nan', '-nan') THEN corr(unemp_rate, shrink_value_per_day) END AS corr FROM rows
UNION ALL
SELECT 'dens_sq_mile' AS measure, count(dens_sq_mile) / count(*) AS coverage, CAST(count(CASE WHEN dens_sq_mile IS NOT NULL AND shrink_value_per_day IS NOT NULL THEN 1 END) AS BIGINT) AS n_pairs, CASE WHEN count(CASE WHEN dens_sq_mile IS NOT NULL AND shrink_value_per_day IS NOT NULL THEN 1 END) >= 2 AND NOT lower(CAST(corr(dens_sq_mile, shrink_value_per_day) AS VARCHAR)) IN ('nan', '-nan') THEN corr(dens_sq_mile, shrink_value_per_day) END AS corr FROM rows
UNION ALL
SELECT 'violent_per_1k' AS measure, count(violent_per_1k) / count(*) AS coverage, CAST(count(CASE WHEN violent_per_1k IS NOT NULL AND shrink_value_per_day IS NOT NULL THEN 1 END) AS BIGINT) AS n_pairs, CASE WHEN count(CASE WHEN violent_per_1k IS NOT NULL AND shrink_value_per_day IS NOT NULL THEN 1 END) >= 2 AND NOT lower(CAST(corr(violent_per_1k, shrink_value_per_day) AS VARCHAR)) IN ('nan', '-nan') THEN corr(violent_per_1k, shrink_value_per_day) END AS corr FROM rows
UNION ALL
SELECT 'property_per_1k' AS measure, count(property_per_1k) / count(*) AS coverage, CAST(count(CASE WHEN property_per_1k IS NOT NULL AND shrink_value_per_day IS NOT NULL THEN 1 END) AS BIGINT) AS n_pairs, CASE WHEN count(CASE WHEN property_per_1k IS NOT NULL AND shrink_value_per_day IS NOT NULL THEN 1 END) >= 2 AND NOT lower(CAST(corr(property_per_1k, shrink_value_per_day) AS VARCHAR)) IN ('nan', '-nan') THEN corr(property_per_1k, shrink_value_per_day) END AS corr FROM rows
