"""Structured Streaming queries of the scoring job (Bronze, Silver, Gold)."""
