"""Table schemas, the layered catalog, landed exports and lookup responses."""
