"""Structured Streaming jobs for the report, registration and uploaded line feeds."""
