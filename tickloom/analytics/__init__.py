"""Reports on ticks and features: data quality, activity, liquidity, trading cost and volatility."""
