SELECT brand_name, item_id FROM catalog_items
