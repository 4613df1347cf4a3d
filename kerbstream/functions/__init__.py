"""Column expressions for text, time and delimited records. All of them run inside the JVM."""
