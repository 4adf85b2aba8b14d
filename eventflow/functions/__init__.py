"""Column expressions: strict decoding, epoch-aligned windows and record text."""
