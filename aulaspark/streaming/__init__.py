"""Tables kept current from deliveries, and Structured Streaming jobs over victim
rows as they are loaded."""
