"""Column expressions that use Spark built-in functions and never raise on malformed strings."""
