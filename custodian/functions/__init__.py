"""Column expressions shared by the jobs: hex checks, JSON text, money, times, hashes."""
