SELECT * FROM {{scan_order_events}} WHERE reason IN ('New Order', 'Changed') AND side = 'Buy'
