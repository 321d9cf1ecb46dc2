SELECT relation,
       count(parents) AS child_rows,
       count(parents) FILTER (id IS NULL) AS null_key_rows,
       count(id) FILTER (parents = 0) AS orphan_rows,
       count(DISTINCT id) FILTER (parents = 0) AS orphan_keys,
       count(id) FILTER (parents > 1) AS multi_match_rows
FROM (
    SELECT 'transactions->orders' AS relation, order_id AS id,
           (SELECT count(*) FROM clean_orders p WHERE p.order_id = c.order_id) AS parents
    FROM clean_transactions c
    UNION ALL
    SELECT 'orders->transactions', order_id,
           (SELECT count(*) FROM clean_transactions p WHERE p.order_id = c.order_id)
    FROM clean_orders c
    UNION ALL
    SELECT 'returns->orders', order_id,
           (SELECT count(*) FROM clean_orders p WHERE p.order_id = c.order_id)
    FROM clean_returns c
    UNION ALL
    SELECT 'transactions->products', product_id,
           (SELECT count(*) FROM clean_products p WHERE p.product_id = c.product_id)
    FROM clean_transactions c
    UNION ALL
    SELECT 'orders->customers', customer_id,
           (SELECT count(*) FROM clean_customers p WHERE p.customer_id = c.customer_id)
    FROM clean_orders c
    UNION ALL
    SELECT 'orders->vendors', vendor_id,
           (SELECT count(*) FROM clean_vendors p WHERE p.vendor_id = c.vendor_id)
    FROM clean_orders c
)
GROUP BY relation
