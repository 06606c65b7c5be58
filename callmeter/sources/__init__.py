"""Table, stream and object sources and sinks."""
