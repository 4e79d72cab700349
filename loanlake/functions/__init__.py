"""Column-level functions: pure ``Column -> Column`` building blocks."""
