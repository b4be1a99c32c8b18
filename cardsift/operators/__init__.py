"""DataFrame operators and fitted stages, from validation to monitoring."""
