"""Fund holdings: history, trades, reconciliation, overlap and funds of funds."""
