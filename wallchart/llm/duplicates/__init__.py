"""Near-duplicate document clustering: signatures, LSH banding, verification on full shingle sets, and union-find."""
