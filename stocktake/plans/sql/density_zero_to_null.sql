SELECT zcta, CASE WHEN lower(CAST(dens_sq_mile AS VARCHAR)) IN ('nan', '-nan') OR dens_sq_mile = 0 THEN NULL ELSE dens_sq_mile END AS dens_sq_mile, land_sq_mile FROM pop_density
