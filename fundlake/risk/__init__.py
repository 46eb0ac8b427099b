"""Fund performance and risk metrics for the latest holdings."""
