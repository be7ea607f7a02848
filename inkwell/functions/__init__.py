"""Column functions: header fields, body extraction, tokens and words."""
