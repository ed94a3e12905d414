"""Column expressions: every function takes and returns ``Column``s and runs
inside whole-stage code generation (no Python UDFs)."""
