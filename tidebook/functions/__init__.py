"""Column expressions for type casts, timestamps, paths, JSON payloads and basic statistics."""
