SELECT satisfaction, count(*) AS n_complaints FROM complaints WHERE satisfaction IS NOT NULL GROUP BY satisfaction
