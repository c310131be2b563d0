SELECT order_name, feed, level AS matched_by, gross, net, refund_date, has_rinv, has_note
FROM ${refunded_orders}
