"""Operators for preparing language-model training text: deduplication, mixing, filtering,
tokenising, personal data, licences and page extraction."""
