"""Detection of benchmark contamination in training documents."""
