SELECT line_id, postal_code, CASE WHEN regexp_full_match(substr(postal_code, 1, 5), '[0-9]{5}') THEN CAST(substr(postal_code, 1, 5) AS INTEGER) END AS zip_code FROM visit_lines
