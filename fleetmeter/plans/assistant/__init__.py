"""Jobs that run, audit and evaluate the fleet assistant."""
