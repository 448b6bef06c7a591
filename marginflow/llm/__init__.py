"""Preparation of language-model training text: scoring, de-duplication,
redaction, extraction, tokenization and packing of document tables."""
