SELECT COLUMNS(*)::VARCHAR FROM raw_order_items
