"""Column expressions shared by the jobs: exact grade arithmetic, time handling, rules."""
