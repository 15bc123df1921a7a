"""Column expressions composed of Spark built-in functions. They run entirely in the JVM."""
