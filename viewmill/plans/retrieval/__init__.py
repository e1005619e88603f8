"""Chunking, embedding, indexing and searching the catalogue and its documents."""
