"""Preparation of language-model training text: filtering, deduplication, decontamination, mixing."""
