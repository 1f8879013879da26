"""Broker data: scraped page parsing, positions, sentiment and broker-symbol network analysis."""
