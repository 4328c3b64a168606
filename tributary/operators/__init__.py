"""DataFrame-to-DataFrame operators: cleansing, nesting, joins, aggregates, history."""
