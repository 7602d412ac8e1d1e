"""Column expressions shared by the jobs: null-safe logic, cleaning rules, derived fields, intervals."""
