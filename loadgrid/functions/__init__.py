"""Column expressions: custom-field decoding, UTC days and weeks, units and labels.

All are built-in Spark expressions, so they run in the JVM and most of them
inside whole-stage code generation.
"""
