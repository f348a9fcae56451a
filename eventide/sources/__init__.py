"""Table loading, raw-line parsers, message topics and external sinks."""
