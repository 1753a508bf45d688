"""Column expressions for seeded sampling, line parsing and labelled record validation. All run inside the JVM."""
