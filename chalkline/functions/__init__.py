"""Column expressions. All use Spark built-in functions and compile into the surrounding stage."""
