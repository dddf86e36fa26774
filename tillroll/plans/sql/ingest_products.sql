SELECT product_id, product_name, category FROM product_raw
