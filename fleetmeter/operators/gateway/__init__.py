"""The model gateway: usage, spend, rate limits and guardrails."""
