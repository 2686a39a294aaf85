"""Preparation of training text: extraction, scoring, deduplication, decontamination and mixing."""
