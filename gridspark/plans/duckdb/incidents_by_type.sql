SELECT type, n_incidents, CAST(row_number() OVER (ORDER BY n_incidents DESC, type) AS INTEGER) AS rank
FROM (SELECT type, count(*) AS n_incidents FROM (SELECT DISTINCT * FROM incidents) WHERE type IS NOT NULL GROUP BY type)
