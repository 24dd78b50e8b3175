"""Column -> Column helpers. All are built-in Spark expressions (whole-stage codegen)."""
