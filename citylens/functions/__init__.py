"""Column expressions shared by the jobs: cleaning, labels, bands and JSON access."""
