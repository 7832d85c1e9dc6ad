SELECT * EXCLUDE (period) FROM correlation_by_period WHERE period = 'train'
