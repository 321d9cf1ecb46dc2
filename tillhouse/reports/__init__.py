"""Reports that combine computed metrics with text from a caller-supplied language model."""
