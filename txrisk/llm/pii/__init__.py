"""PII detection and redaction using validated patterns, plus a skip-chain CRF for spans the patterns miss."""
