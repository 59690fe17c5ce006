SELECT channel, n_complaints, CAST(row_number() OVER (ORDER BY n_complaints DESC, channel) AS INTEGER) AS rank
FROM (SELECT channel, count(*) AS n_complaints FROM complaints WHERE channel IS NOT NULL GROUP BY channel)
