SELECT * FROM {{order_flow}}
