"""Column expressions that run in the JVM and require no shuffle."""
