SELECT * FROM halo_days WHERE tt_rows > 0 AND g_brand_rows > 0
