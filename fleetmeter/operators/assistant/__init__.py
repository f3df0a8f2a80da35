"""The fleet assistant: question answering, run tracing and answer evaluation."""
