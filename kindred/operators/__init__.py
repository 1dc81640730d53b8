"""DataFrame operators: columns and rows, joins, aggregates, windows, features and models."""
