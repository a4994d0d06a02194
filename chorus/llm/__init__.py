"""Operators for preparing language-model training text: filters, scores, mixing, fingerprints."""
