"""Finding and redacting personal data: generators propose spans, boosted trees judge them, thresholds select."""
