SELECT order_id, product_id, default_code, ordered::DECIMAL(18, 4) AS quantity, unit_price,
    product_count = 1 AS single_product
FROM ${order_products}
LEFT JOIN products ON products.id = product_id
