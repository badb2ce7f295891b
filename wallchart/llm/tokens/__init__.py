"""Tokenization with published vocabulary files: token counts, and SentencePiece ids with their source spans."""
