"""Full-text search: conditions, searchable text, and single and batch queries."""
