SELECT * FROM ${stg_schools}
