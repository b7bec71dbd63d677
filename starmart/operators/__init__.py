"""Table operators: DataFrame transformations that reference their input columns by name."""
