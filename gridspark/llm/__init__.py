"""Preparation of training text: filters, near-duplicate removal, mixing and encoding."""
