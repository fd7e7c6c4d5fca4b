"""Column expressions for tokens, timestamps, labels, HTML, directives and bitmaps."""
