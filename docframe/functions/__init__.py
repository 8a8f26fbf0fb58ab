"""Column builders: field paths, filter documents, value expressions, dates, CSV text."""
