"""Reading input tables with declared schemas and writing period-partitioned outputs."""
