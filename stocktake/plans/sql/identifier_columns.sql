SELECT line_id, CAST(ship_id AS VARCHAR) AS ship_id, CAST(address1 AS VARCHAR) AS address1, CAST(customer_id AS VARCHAR) AS customer_id, CAST(sales_rep_id AS VARCHAR) AS sales_rep_id, CAST(item_id AS VARCHAR) AS item_id, CAST(old_item_id AS VARCHAR) AS old_item_id, CAST(item_UPC AS VARCHAR) AS item_UPC, CAST(old_item_UPC AS VARCHAR) AS old_item_UPC, CAST(ship_list_pk AS VARCHAR) AS ship_list_pk, CAST(sales_rep_id_2 AS VARCHAR) AS sales_rep_id_2, CAST(list_header_id AS VARCHAR) AS list_header_id FROM visit_lines
