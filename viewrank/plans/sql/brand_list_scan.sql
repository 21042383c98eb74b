SELECT brand_name FROM brand_names
