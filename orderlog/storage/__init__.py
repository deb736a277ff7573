"""Storage layer: the table store, its SQL catalog integration and scratch space."""
