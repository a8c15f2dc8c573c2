"""Table operators: roll-ups, joins, reports, spatial search and time-series analytics."""
