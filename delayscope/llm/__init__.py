"""Operators for preparing language-model training data: extraction, quality,
personal data, near duplicates, token counts, encoding, packing, vector search,
URL verdicts and licence scans. Nothing else in the library imports this package."""
