"""Column expressions that run in the JVM and return null on invalid input instead of failing."""
