"""Column expressions and decoders built from Spark built-ins."""
