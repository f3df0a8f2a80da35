"""Jobs that call model providers, price the calls and report on the cost ledger."""
