"""Column expressions. Each returns a pyspark Column and runs inside whole-stage codegen."""
