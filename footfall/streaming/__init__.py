"""Structured Streaming jobs whose stored results match a batch run over all input so far."""
