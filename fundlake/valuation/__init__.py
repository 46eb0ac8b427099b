"""Valuation of holdings and funds, and breakdowns of net asset value (NAV)."""
