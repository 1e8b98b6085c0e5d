"""End-to-end batch jobs that take paths and dates, chain the operators and save the results."""
