"""Build searchable product and vendor documents, and retrieve those relevant to a query."""
