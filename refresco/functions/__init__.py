"""Column expressions shared by the jobs: text normalization, parsing, amounts."""
