SELECT date_key, year(date_key)::INT AS year, quarter(date_key)::INT AS quarter,
       month(date_key)::INT AS month, monthname(date_key) AS month_name, day(date_key)::INT AS day,
       (dayofweek(date_key) + 1)::INT AS day_of_week, day_of_week IN (1, 7) AS is_weekend
FROM (
    SELECT unnest(generate_series(
        make_date(min(year), 1, 1), make_date(max(year), 12, 31), INTERVAL 1 DAY
    ))::DATE AS date_key
    FROM (
        SELECT year(timezone('UTC', order_purchase_date)) AS year FROM clean_orders
        UNION ALL
        SELECT year(timezone('UTC', return_date)) FROM clean_returns
    )
)
