"""DataFrame -> DataFrame operators: filters, joins, aggregates, page extraction and scoring."""
