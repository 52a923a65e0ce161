"""Feed definitions and lake sources and sinks."""
