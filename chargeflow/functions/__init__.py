"""Column-level helpers: Spark built-in expressions only, so whole-stage codegen applies."""
