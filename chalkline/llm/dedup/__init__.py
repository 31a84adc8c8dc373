"""Document-level and passage-level corpus deduplication."""
