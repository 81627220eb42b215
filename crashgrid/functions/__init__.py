"""Column -> Column helpers shared by batch and streaming jobs (all JVM-side)."""
