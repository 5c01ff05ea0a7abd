"""PII detection and redaction using validated patterns and a semi-Markov CRF."""
