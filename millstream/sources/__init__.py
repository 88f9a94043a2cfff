"""Sources: declared-schema table readers and parsers that turn captured device traffic into readings."""
