SELECT country_code, country_name, region FROM country_seed
