"""Column expressions shared by the jobs. All of them are Spark built-ins; there are no UDFs."""
