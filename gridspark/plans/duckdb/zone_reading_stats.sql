WITH zones AS (SELECT unnest(['Lac-Nord', 'Haute-Ville', 'Plaine-Est', 'Quai-Sud', 'Docks', 'Bois-Ouest', 'Vieux-Moulin', 'Campus-Tech']) AS zone),
per_zone AS (
  SELECT zone, sum(kwh) AS s, count(kwh) AS n, max(kwh) AS max_kwh FROM stored_readings WHERE zone IN ('Lac-Nord', 'Haute-Ville', 'Plaine-Est', 'Quai-Sud', 'Docks', 'Bois-Ouest', 'Vieux-Moulin', 'Campus-Tech') GROUP BY zone
),
peak AS (
  SELECT r.zone, max(r.date) AS max_date FROM stored_readings r JOIN per_zone p ON r.zone = p.zone AND r.kwh = p.max_kwh GROUP BY r.zone
)
SELECT z.zone, CAST(coalesce(p.s, 0) AS DECIMAL(28,2)) AS total_kwh,
  CASE WHEN p.n > 0 THEN CAST(p.s AS DOUBLE) / p.n END AS mean_kwh,
  CAST(p.max_kwh AS DECIMAL(8,2)) AS max_kwh, k.max_date
FROM zones z LEFT JOIN per_zone p ON z.zone = p.zone LEFT JOIN peak k ON z.zone = k.zone
