"""Distributed query plans shared by several operators, for cases Catalyst does not optimize."""
