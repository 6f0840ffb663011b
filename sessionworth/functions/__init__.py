"""Column expressions for timestamps, numbers, ratios and CSV text. All run inside the JVM."""
