-- Order lines with their billable units: delivered, else ordered, rounded half to even.
SELECT *,
    greatest(
        coalesce(nullif(round_even(qty_delivered, 0), 0), round_even(product_uom_qty, 0)), 0
    )::BIGINT AS units
FROM order_lines
