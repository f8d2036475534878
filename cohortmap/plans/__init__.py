"""Ready-made jobs. Each takes a session and the location of its input, and returns its result."""
