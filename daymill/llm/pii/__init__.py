"""PII detection and redaction using weak supervision."""
