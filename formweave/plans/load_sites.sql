-- Sites with blank countries as null and the number of sites in each network.
SELECT id AS site_id, name,
       CASE WHEN trim(country) = '' THEN NULL ELSE country END AS country,
       CASE WHEN trim(country_code) = '' THEN NULL ELSE country_code END AS country_code,
       network,
       CAST(count(*) OVER (PARTITION BY network) AS INTEGER) AS n_sites_in_network
FROM sites
