"""Business reports.

Unless noted otherwise, ``orders`` has one row per order with the order fact columns from
``gold.order_details``, and ``items`` is the item fact table from ``gold.item_details``.
"""
