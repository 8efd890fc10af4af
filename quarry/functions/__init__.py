"""Column expressions: strict number parsing and text rules, evaluated inside the JVM."""
