"""DataFrame -> DataFrame building blocks: filters, reshaping, period masks, joins, measures, sampling, walks."""
