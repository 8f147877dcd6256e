"""Whole jobs composed from the operators: list crawls, dispatch cycles, result jobs."""
