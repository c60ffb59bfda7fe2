"""Column expressions. All use built-in Spark functions only, so rows never leave the JVM."""
