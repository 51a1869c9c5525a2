SELECT 'food_access' AS source, CAST(zip_code AS BIGINT) AS zip_code, CASE WHEN lower(CAST(POP2010 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE POP2010 END AS POP2010, CASE WHEN lower(CAST(LAPOP1_10 AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE LAPOP1_10 END AS LAPOP1_10, CASE WHEN lower(CAST(FD_ratio AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE FD_ratio END AS FD_ratio, CAST(NULL AS DOUBLE) AS unemp_rate, CAST(NULL AS DOUBLE) AS dens_sq_mile FROM food_access
UNION ALL SELECT 'unemployment', CAST(zip AS BIGINT), NULL, NULL, NULL, CASE WHEN lower(CAST(unemp_rate AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE unemp_rate END, NULL FROM unemployment
UNION ALL SELECT 'pop_density', CAST(zcta AS BIGINT), NULL, NULL, NULL, NULL, CASE WHEN lower(CAST(dens_sq_mile AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE dens_sq_mile END FROM pop_density
