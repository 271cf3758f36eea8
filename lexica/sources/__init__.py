"""Table readers, stored text-line parsers and text sinks."""
