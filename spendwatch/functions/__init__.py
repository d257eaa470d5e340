"""Column expressions. Nothing here starts a job, and everything runs inside the JVM."""
