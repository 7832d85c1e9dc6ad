SELECT date, ticker, metric, CASE WHEN age <= 70 THEN value END AS value FROM carried_metrics
