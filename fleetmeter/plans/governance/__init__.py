"""Jobs that enforce and audit data access policies."""
