"""Column functions: pure ``Column -> Column`` building blocks."""
