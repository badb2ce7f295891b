"""Document scoring with an interpolated modified Kneser-Ney n-gram model trained on the corpus itself."""
