"""Main content extraction from raw web pages."""
