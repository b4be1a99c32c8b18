"""Column formulas. Nothing here reads data or starts a job."""
