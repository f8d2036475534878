"""Column expressions shared by the sources and operators. None of them runs Python on the executors."""
