"""Column expressions. All use Spark built-in functions and run inside the JVM."""
