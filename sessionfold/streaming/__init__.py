"""The quote session job and its monitors as Structured Streaming queries."""
