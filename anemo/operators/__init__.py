"""Operators: ``DataFrame -> DataFrame`` building blocks built from Spark built-ins."""
