"""Column expressions shared by the batch and streaming jobs (all JVM built-ins)."""
