"""Training-data preparation for language models: deduplication, filtering, mixing and tokenising of documents."""
