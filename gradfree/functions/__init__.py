"""Per-row building blocks: Column expressions and the array formulas that tasks apply."""
