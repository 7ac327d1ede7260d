"""The array arithmetic that runs inside tasks, on pieces whose size the operators bound."""
