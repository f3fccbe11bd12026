"""Query plans: exact queries, lifted private queries, and batch jobs."""
