"""Search and duplicate detection over embeddings."""
