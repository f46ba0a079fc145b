"""Column-level helpers (Python string semantics as Spark expressions) and the
executor-side HTML reader."""
