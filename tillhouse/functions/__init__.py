"""Column expressions for parsing, code mapping, exact arithmetic, dates, text and LLM responses."""
