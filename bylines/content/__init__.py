"""Article content analysis: embeddings, research areas, languages and keywords."""
