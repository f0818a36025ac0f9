"""Sources, sinks, layers, catalog registration and serving views."""
