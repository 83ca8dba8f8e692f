SELECT * FROM {{orders_with_touch}} WHERE band <= 5
