"""Session configuration, shared scratch storage and utilities for handling data skew."""
