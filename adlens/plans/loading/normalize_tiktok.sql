SELECT * FROM fact_rows WHERE platform = 'tiktok'
