"""Preparing training text at scale: deduplication, extraction, filtering, mixing, packing."""
