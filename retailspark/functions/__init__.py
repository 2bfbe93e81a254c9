"""Column expressions shared by the jobs: revenue, flags, calendar parts."""
