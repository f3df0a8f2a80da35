"""Jobs that process the model gateway's usage and payload logs."""
