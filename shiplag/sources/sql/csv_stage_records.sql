-- The readable records of the export lines, bound by position.
-- uses: split_lines
SELECT field[1] AS payment_type, field[2] AS days_actual, field[3] AS days_scheduled,
       field[4] AS item_profit, field[5] AS sales_per_customer, field[6] AS delivery_status,
       field[7] AS late_delivery_risk, field[8] AS category_id, field[9] AS category_name,
       field[10] AS customer_city, field[11] AS customer_country, field[12] AS customer_email,
       field[13] AS customer_fname, field[14] AS customer_id, field[15] AS customer_lname,
       field[16] AS customer_password, field[17] AS customer_segment, field[18] AS customer_state,
       field[19] AS customer_street, field[20] AS customer_zipcode, field[21] AS department_id,
       field[22] AS department_name, field[23] AS latitude, field[24] AS longitude,
       field[25] AS market, field[26] AS order_city, field[27] AS order_country,
       field[28] AS order_customer_id, field[29] AS order_date, field[30] AS order_id,
       field[31] AS item_product_id, field[32] AS discount, field[33] AS discount_rate,
       field[34] AS item_id, field[35] AS item_price, field[36] AS profit_ratio,
       field[37] AS quantity, field[38] AS sales, field[39] AS order_item_total,
       field[40] AS profit_per_order, field[41] AS order_region, field[42] AS order_state,
       field[43] AS order_status, field[44] AS order_zipcode, field[45] AS product_id,
       field[46] AS product_category_id, field[47] AS product_description,
       field[48] AS product_image, field[49] AS product_name, field[50] AS product_price,
       field[51] AS product_status, field[52] AS ship_date, field[53] AS shipping_mode
FROM split_lines
WHERE kind IN ('short', 'long', 'sound')
