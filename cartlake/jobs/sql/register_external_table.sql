SELECT COLUMNS(*)::VARCHAR FROM orders
