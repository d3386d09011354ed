"""Preparing training text at scale: filtering, deduplication, scanning and tokenising of documents."""
