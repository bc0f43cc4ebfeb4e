"""Column expressions that define each business rule once and are evaluated in the JVM."""
