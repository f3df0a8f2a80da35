"""Data sources and sinks: raw tables, CSV ledgers, stored tables and the catalog."""
