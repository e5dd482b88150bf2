"""Column expressions. All of them are built from Spark SQL functions and run in the JVM."""
