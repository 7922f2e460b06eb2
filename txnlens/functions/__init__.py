"""Column-level building blocks (Column -> Column), evaluated inside the JVM."""
