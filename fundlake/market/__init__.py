"""Market data: the price feed, price quality checks, FX rates and generated scenarios."""
