"""Generic DataFrame operators: latest rows, intervals, joins, conformance, checks."""
