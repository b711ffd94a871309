"""Preparation of training text for language models: extraction, filters, near-copies, packing."""
