SELECT store_id, store_name, location FROM store_raw
