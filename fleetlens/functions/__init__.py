"""Column expressions shared by the operators (pure Spark SQL, no UDFs)."""
