"""Writers with retry-safe output: index twins, tables and databases."""
