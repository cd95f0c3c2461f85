"""The hospital star schema, written with the general operators."""
