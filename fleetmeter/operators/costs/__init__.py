"""Calls to external model providers: routing, metering, pricing and the cost ledger."""
