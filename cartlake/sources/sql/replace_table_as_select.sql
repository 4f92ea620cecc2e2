-- uses: order_item_rollup
SELECT * FROM order_item_rollup
