"""Column expressions. Everything here is evaluated in the JVM; there are no Python UDFs."""
