"""Column expressions: calendar parts, casts and text parsers (all JVM-side)."""
