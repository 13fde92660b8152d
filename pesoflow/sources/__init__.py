"""Table sources and sinks: snapshot folders, versioned tables, payload archives."""
