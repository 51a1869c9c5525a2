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
)
SELECT line_id, date_diff('second', TIMESTAMP '1970-01-01 00:00:00', visit_date) AS visit_date_int, date_diff('second', TIMESTAMP '1970-01-01 00:00:00', prev_visit_date) AS prev_visit_date_int, date_diff('second', TIMESTAMP '1970-01-01 00:00:00', prev_item_move_date) AS prev_item_move_date_int, date_diff('second', TIMESTAMP '1970-01-01 00:00:00', last_edit_date) AS last_edit_date_int, date_diff('second', TIMESTAMP '1970-01-01 00:00:00', creation_date) AS creation_date_int FROM parsed
