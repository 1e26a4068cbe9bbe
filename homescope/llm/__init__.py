"""Training-data operators: deduplication, language identification, tokenizing, scoring and mixing of text."""
