"""Column expressions and aggregation kernels shared by the operators."""
